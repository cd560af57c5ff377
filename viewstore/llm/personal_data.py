"""Find personal data by patterns, and more of it by the words around it.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
form.  They are the seeds of a search by context: the words in front of them
become patterns, a pattern is trusted by the share of known data among all
that it introduces, and what trusted patterns introduce becomes known in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import pieces
from .staging import stage

KINDS = ("email", "ip", "card", "phone")
# Keys and passwords have no form of their own; a name in front of them gives them away.
SECRET = "secret"
# Rounds of scoring, the trust a pattern needs, and distinct data it must introduce.
ROUNDS, TRUSTED, LEAST_SUPPORT = 3, 0.6, 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number can't begin inside another, so each run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Other things that look like identifiers, and the two words before them.
_PART = r"[^\s\"'|,;<>()]"
_TOKEN = re.compile(rf"(?<!{_PART})(?:(?![0-9]){_PART})*+[0-9]{_PART}*+")
# Addresses that avoid the usual form, and digit groups as long as phone numbers.
_AT, _DOT = r"(?:@|\x20?[(\[{]\x20?at\x20?[)\]}]\x20?)", r"(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?)"
_ADDRESS = re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*+", re.IGNORECASE)
_GROUPS = re.compile(r"(?<![^\s\"'|,;<>(])[+(]{0,2}[0-9]{1,8}(?:[\x20().-]{1,3}[0-9]{2,8})+(?![\w:])")
_PHONE_DIGITS = range(7, 16)
_SECRET = re.compile(
    r"(?<![A-Za-z])(?:api[_-]?key|access[_-]?key|secret|token|password|passwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
    r"(?P<value>(?=[^\s\"']*[0-9])[A-Za-z0-9+/_.=-]{16,})", re.IGNORECASE,
)
_BEFORE = re.compile(r"(\S+)\s+(\S+)\s*[\"'(]?\Z")
_CONTEXT = 80

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SCHEMA = f"doc_id long, base {_SPANS}, seen array<struct<kind:string,start:long,end:long,pattern:string,value:string>>"


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``(doc_id, base, found)``, spans of ``(kind, start, end)`` in code points.

    ``base`` has what the forms recognise, ``found`` what context adds, under
    the kind that its pattern mostly introduces, and secrets that are assigned
    to a name such as ``token`` or ``api_key``.  A null text is empty.  Rows
    with the same id count as one document for ``found``; rows without one get
    only ``base``.
    """
    scanned = stage(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(_scan, _SCHEMA),
        "scanned",
    )
    seen = stage(scanned.select("doc_id", F.explode("seen").alias("s")).select("doc_id", "s.*"), "seen")
    patterns = _trusted(seen)
    place = ["doc_id", "kind", "start", "end"]
    by_context = seen.filter("kind IS NULL").join(patterns, "pattern").withColumn("kind", F.col("trusted_kind"))
    added = by_context.select(*place).unionByName(seen.filter(F.col("kind") == SECRET).select(*place))
    found = stage(
        added.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("found")),
        "found",
    )
    return scanned.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "base", F.coalesce("found", F.array().cast(_SPANS)).alias("found")
    )


def in_order(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and kind, joined by commas."""
    rank = lambda kind: F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), kind)
    placed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _trusted(seen: DataFrame) -> DataFrame:
    """``(pattern, trusted_kind)`` of the patterns that mostly introduce personal data."""
    edges = stage(
        seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-data"
    )
    known = F.col("kind").isNotNull().cast("double")
    scores = edges.select("value", known.alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        scored = edges.join(stage(scores, "data-scores"), "value")
        trust = stage(
            scored.groupBy("pattern").agg(
                (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("support"), F.max("kind").alias("trusted_kind")
            ).filter(F.col("support") >= LEAST_SUPPORT),
            "pattern-trust",
        )
        scores = edges.join(trust, "pattern", "left").groupBy("value").agg(
            F.greatest(F.max(known), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")
        )
    return trust.filter(F.col("trust") >= TRUSTED).filter("trusted_kind IS NOT NULL").select("pattern", "trusted_kind")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    seen = pa.list_(pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "pattern": pa.string(), "value": pa.string()}
    ))
    for batch in batches:
        for part in pieces(batch, "text"):
            base, around = [], []
            for text in part["text"].to_pylist():
                own = base_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in own])
                around.append(_contexts(text or "", own))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(base, spans), pa.array(around, seen)], ["doc_id", "base", "seen"]
            )


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything that the forms recognise."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from the ``@`` so that long words are read once."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _card(match: str) -> bool:
    """14 to 19 digits whose Luhn sum ends in zero."""
    digits = [int(c) for c in match if c.isdigit()]
    if not 14 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def _contexts(text: str, base: list[tuple[str, int, int]]) -> list[dict]:
    """The known data and the unknown identifiers of a text, with the words before them."""
    digits = lambda match: sum(c.isdigit() for c in match[0])
    spans = _with_free(list(base), _SECRET.finditer(text), SECRET, "value") if "=" in text or ":" in text else list(base)
    spans = _with_free(spans, _ADDRESS.finditer(text))
    if re.search("[0-9]", text):
        spans = _with_free(spans, (m for m in _GROUPS.finditer(text) if digits(m) in _PHONE_DIGITS))
        spans = _with_free(spans, (m for m in _TOKEN.finditer(text) if digits(m) >= 5))
    found = []
    for kind, start, end in spans:
        before = _BEFORE.search(text, max(0, start - _CONTEXT), start)
        if before or kind == SECRET:
            # A secret at the very beginning has no pattern, but is one all the same.
            pattern = re.sub("[0-9]", "9", f"{before[1]} {before[2]}".lower()) if before else None
            found.append({"kind": kind, "start": start, "end": end, "pattern": pattern, "value": text[start:end]})
    return found


def _with_free(spans: list[tuple], matches: Iterator[re.Match], kind: str | None = None, group: int | str = 0) -> list[tuple]:
    """``spans`` and, as ``kind``, the matches that overlap none of them."""
    taken = sorted((start, end) for _, start, end in spans)
    free, at = [], 0
    for match in matches:
        while at < len(taken) and taken[at][1] <= match.start(group):
            at += 1
        if at == len(taken) or taken[at][0] >= match.end(group):
            free.append((kind, *match.span(group)))
    return spans + free
