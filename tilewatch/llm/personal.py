"""Personal data in texts: patterns propose spans, checksums confirm them and nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tilewatch.functions.batches import sized_slices
from tilewatch.session import ship_package

LEAST_SCORE = 0.5
NEARBY = 40  # characters before a span in which a context word counts
CONTEXT_WEIGHT = 0.3

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def digits_of(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def passes_luhn(found: str) -> bool:
    """13 to 19 digits whose last is the check digit of payment cards."""
    digits = [int(d) for d in reversed(digits_of(found))]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def passes_mod_97(found: str) -> bool:
    """15 to 34 characters whose check digits are those of an international bank account number."""
    account = found.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_address(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is that of a confirmed span without a context word nearby."""

    name: str
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float
    context: re.Pattern


def _near(*words: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?:{'|'.join(words)})", re.IGNORECASE)


# A repeated part never gives back what it took, so the time for a text grows with its length alone.
KINDS = (
    Kind("email", re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), bool, 0.9, _near("e-?mail", "contact", "write to")),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_address, 0.6, _near("ip", "address", "host", "server")),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), passes_luhn, 0.8, _near("card", "visa", "master", "credit", "debit")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= len(digits_of(found)) <= 15, 0.7,
         _near("tel", "phone", "call", "mobile", "fax")),
    Kind("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"), passes_mod_97, 0.9,
         _near("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("local phone", re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"), bool, 0.3,
         _near("tel", "phone", "call", "mobile", "fax")),
)
#: The kinds that are personal data wherever they stand. The others must not overlap them.
CERTAIN = ("email", "ip", "card", "phone")
_TELLING = re.compile("[@0-9]")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _matches(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``text`` that the kind's pattern proposes and its test confirms, from left to right."""
    ended = 0
    for found in kind.pattern.finditer(text):
        start, end = found.span()
        if kind.name == "email":  # searched from the @, as any word may begin a mailbox
            while start > ended and text[start - 1] in _MAILBOX:
                start -= 1
            if start == found.start():
                continue
            ended = end
        if kind.confirms(found.group()):
            yield start, end


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in ``text``, by kind, then start."""
    if not _TELLING.search(text):
        return []
    spans = []
    for kind in KINDS:
        certain = [span for span in spans if span[0] in CERTAIN]
        for start, end in _matches(kind, text):
            named = kind.context.search(text, max(0, start - NEARBY), start)
            score = min(1.0, kind.score + (CONTEXT_WEIGHT if named else 0))
            if kind.name in CERTAIN or (score >= LEAST_SCORE and all(end <= s or e <= start for _, s, e, _ in certain)):
                spans.append((kind.name, start, end, score))
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in each ``text``: kind, start, end and score.

    Starts and ends count characters; the end is exclusive. Spans are in the order of :data:`KINDS`,
    then of their start. Mail and network addresses, card numbers that pass their checksum and
    international phone numbers always count. Bank accounts count if they pass theirs, and national
    phone numbers if a word such as "phone" stands before them. A null or empty text has no spans.
    Every row is judged alone, whatever its ``doc_id``. Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def read(batches):
        for batch in sized_slices(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in personal_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _ARROW_SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(read, T.StructType([docs.schema["doc_id"], T.StructField("spans", SPANS)]))
