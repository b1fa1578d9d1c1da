"""Personal data in text: fixed formats, and identifiers found through the words around them.

Addresses, card and phone numbers in their usual formats are the seeds. The words before and
after them are patterns, such as "call me at". All texts' patterns and the identifiers they
surround form a graph. A pattern is good if nearly all known identifiers around it are of one
kind; unknown ones speak neither for nor against it. Unknown identifiers that good patterns
surround are taken as personal data of the same kind and count as known from then on, also for
patterns that no usual format occurs in, until no more are found. Those that don't look like the
kind, such as a year in the place of a phone number, are only taken where they are no more than
the known ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
LEAST_KNOWN = 5
LEAST_CONFIDENCE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"[^ \t-\r]*[0-9@][^ \t-\r]*")
_NUMERIC = "0123456789()[]+./-"
_BETWEEN_GROUPS = re.compile(r" +(?:[-/()]+ +)?")
_NEXT_GROUP = re.compile(r"[(\[]?[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_AROUND = 80
_LIKE_EMAIL = re.compile(r"@|(?<![a-z])at(?![a-z])|[a-z0-9-]\.[a-z]{2}")
_LIKE_IP = re.compile(r"(?<![0-9a-f])(?:[0-9a-f]*+[^0-9a-z]){3}[0-9a-f]")
_NUMBER = re.compile(r"(?<![0-9a-z])[0-9](?:[^0-9a-z]*+[0-9])*+(?![a-wyz])")
_DATE_OR_AMOUNT = re.compile(r"[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:[0-9]{2}){1,2}|"
                             r"[0-9]{1,3}(?:,[0-9]{3})+|[12][0-9]{3} ?[-/] ?[12][0-9]{3}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def seed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers in usual formats, in order; kinds index ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the one before with the one after."""
    before = _WORD.findall(text, max(0, start - _AROUND), start)[-2:]
    after = _WORD.search(text, end, end + _AROUND)
    out = [" ".join(before) + " _"] if len(before) == 2 else []
    if before and after:
        out.append(f"{before[-1]} _ {after[0]}")
    return [p.lower() for p in out]


def _continues(text: str, left: tuple[int, int], right: tuple[int, int]) -> bool:
    """Whether two runs without white space are groups of one number, as in (555) 010-9999."""
    if not _BETWEEN_GROUPS.fullmatch(text, left[1], right[0]) or not _NEXT_GROUP.match(text, *right):
        return False
    head = text[slice(*left)].rstrip(_NUMERIC)
    return (text[left[1] - 1] in "0123456789)]/-" and left[0] + len(head) < left[1] and not head[-1:].isalnum()
            and not text[slice(*right)].rstrip(".,;:!?\"'").strip(_NUMERIC))


def _unknown(text: str, seeds: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Possible identifiers besides the seeds, each as the spans of its groups."""
    taken = np.array([(start, end) for start, _, end in seeds] or [(-1, -1)])
    groups = []
    for match in _MENTION.finditer(text):
        if not ((taken[:, 0] < match.end()) & (taken[:, 1] > match.start())).any():
            if groups and not _continues(text, groups[-1], match.span()):
                yield groups
                groups = []
            groups.append(match.span())
    if groups:
        yield groups


def _looks(identifier: str) -> int:
    """The kinds that an unknown identifier may be by its looks, as bits."""
    text = identifier.lower()
    digits = max((sum(c.isdigit() for c in number) for number in _NUMBER.findall(text)), default=0)
    if _DATE_OR_AMOUNT.fullmatch(text.strip("$.,;:!?()[]\"'")):
        digits = 0
    like = (_LIKE_EMAIL.search(text), _LIKE_IP.search(text), digits >= 8, digits >= 6)
    return sum(1 << kind for kind, yes in enumerate(like) if yes)


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_MENTIONED = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                        ("looks", pa.int32()), ("identifier", pa.string()), ("patterns", pa.list_(pa.string()))])
_READ_SQL = ("ref long, id {}, seeds array<struct<start:long,kind:int,end:long>>, mentions array<"
             "struct<start:long,kind:int,end:long,looks:int,identifier:string,patterns:array<string>>>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds, mentions = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans, around = [], []
            if _MENTION_CHARS.search(text):
                spans = seed_spans(text)
                found = [(kind, [(start, end)]) for start, kind, end in spans]
                for kind, groups in found + [(None, groups) for groups in _unknown(text, spans)]:
                    start, end = groups[0][0], groups[-1][1]
                    # A number before or after may belong to the words around, as in "room 12 555-0101".
                    patterns = list(dict.fromkeys(p for span in [(start, end), *groups] for p in _patterns(text, *span)))
                    if patterns:
                        looks = _looks(text[start:end]) if kind is None else 1 << kind
                        around.append({"start": start, "kind": kind, "end": end, "looks": looks,
                                       "identifier": text[start:end], "patterns": patterns})
            seeds.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            mentions.append(around)
        yield pa.record_batch([batch.column("ref"), batch.column("id"), pa.array(seeds, pa.list_(_SPAN)),
                               pa.array(mentions, pa.list_(_MENTIONED))], names=["ref", "id", "seeds", "mentions"])


_MENTION_CHARS = re.compile("[0-9@]")


def _weigh(edges: DataFrame) -> DataFrame:
    """What the identifiers around each pattern say, for patterns with enough of one kind.

    ``means`` is the kind of most known ones, ``support`` their number, ``known`` that of all
    known ones and ``odd`` that of others that don't look like the kind.
    """
    known = F.col("kind").isNotNull() & (F.getbit("looks", F.col("kind")) == 1)
    kinds = [F.struct(F.count_if(known & (F.col("kind") == kind)).alias("support"), F.lit(kind).alias("means"),
                      F.count_if(~known & (F.getbit("looks", F.lit(kind)) == 0)).alias("odd")) for kind in range(len(KINDS))]
    return edges.groupBy("pattern").agg(F.greatest(*kinds).alias("best"), F.count_if(known).alias("known")).select(
        "pattern", "best.*", "known").where(F.col("support") >= LEAST_KNOWN)


def _discover(read: DataFrame, scratch: Scratch) -> DataFrame:
    """(ref, found): spans of unknown identifiers in the surroundings of known ones."""
    mentions = read.select("ref", F.inline("mentions")).select(
        "ref", "start", "end", "kind", "looks", F.xxhash64("identifier").alias("identifier"),
        F.explode("patterns").alias("pattern"))
    edges = scratch.write(mentions.groupBy("pattern", "identifier").agg(
        F.max("kind").alias("kind"), F.bit_or("looks").alias("looks")), "edges")
    fits = (F.getbit("looks", F.col("means")) == 1) | (F.col("odd") <= F.col("support"))
    found = edges.select("identifier", F.col("kind").alias("found")).limit(0)
    for n in count():
        now = edges.join(found, "identifier", "left").withColumn("kind", F.coalesce("kind", "found"))
        patterns = _weigh(now)
        trust = F.col("support") / F.col("known")
        new = scratch.write(now.where("kind is null").join(patterns.where(trust >= LEAST_CONFIDENCE), "pattern").where(
            fits).groupBy("identifier").agg(F.max(F.struct(trust, "support", "means")).alias("best")).select(
            "identifier", F.col("best.means").alias("found")), f"found-{n}")
        if new.isEmpty():
            break
        found = found.unionByName(new)
    return mentions.where("kind is null").join(found, "identifier").join(patterns, "pattern").where(
        fits & (F.col("means") == F.col("found"))).groupBy("ref", "start", "end").agg(F.min("found").alias("kind")).groupBy(
        "ref").agg(F.collect_set(F.struct("start", "kind", "end")).alias("found"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``ref`` (a hash of id and text), its id, ``seeds`` and ``spans``.

    ``seeds`` are spans in usual formats, ``spans`` these and the discovered ones, as arrays of
    (start, kind, end) in order; offsets count code points, ``end`` is exclusive and ``kind``
    indexes ``KINDS``. Seeds of different kinds may overlap; discovered spans overlap no seed.
    Null texts are empty. Repeated rows give equal results, null ids stay null and other columns
    are ignored.
    """
    rows = docs.select(F.xxhash64(id_column, text_column).alias("ref"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    scratch = Scratch(docs.sparkSession, "personal-data")
    read = scratch.write(rows.mapInArrow(_read, _READ_SQL.format(rows.schema["id"].dataType.simpleString())), "read")
    both = read.select("ref", "id", "seeds").join(_discover(read, scratch), "ref", "left")
    return both.select("ref", F.col("id").alias(id_column), "seeds", F.array_sort(
        F.when(F.col("found").isNull(), F.col("seeds")).otherwise(F.concat("seeds", "found"))).alias("spans"))


def _mask(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = pa.RecordBatch.from_struct_array(batch.column("doc"))
        place = docs.schema.get_field_index(column)
        texts = docs.column(place).to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                out, at = [], 0
                for span in spans:
                    if span["end"] > at:
                        out += [texts[i][at:max(at, span["start"])], f"<{KINDS[span['kind']]}>"]
                        at = span["end"]
                texts[i] = "".join(out) + texts[i][at:]
        yield docs.set_column(place, column, pa.array(texts, docs.schema.field(place).type))


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each identifier replaced by its kind, such as ``<email>``; all columns stay.

    Null and empty texts stay as they are. Repeated rows are masked alike and all returned.
    """
    found = find_personal_data(docs, id_column, text_column).where(F.size("spans") > 0).groupBy("ref").agg(
        F.first("spans").alias("spans"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("ref"))
    return rows.join(found, "ref", "left").select("doc", "spans").mapInArrow(partial(_mask, column=text_column), docs.schema)
