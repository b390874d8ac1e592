"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed rules find the usual forms.  A character tagger, trained on what the rules
label in a sample of the corpus and on rewritten forms of it, adds spans that the
rules miss.  Every span holds a digit or an ``@``, so the tagger only reads
overlapping windows around those characters; where windows disagree, each
character takes the tag of the window that sees most of its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow, materialize
from newsflow.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EVIDENCE = re.compile(r"[0-9@]")
# A match can't start inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
BLOCK_WINDOWS = 2048


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _sound(kind: str, found: str) -> bool:
    """Whether a string's numbers can be those of its kind."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in re.findall("[0-9]+", found))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """What the fixed rules find, in the order of KINDS, then by start."""
    found: list[Span] = []
    if not _EVIDENCE.search(text):
        return found
    at, free = text.find("@"), 0
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for kind, rule in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in rule.finditer(text) if _sound(kind, m.group())]
    return found


def windows(text: str) -> list[int]:
    """Starts of the windows that cover every digit and @ with room on both sides."""
    starts: list[int] = []
    for m in _EVIDENCE.finditer(text):
        first = max(0, (m.start() - STRIDE) // STRIDE * STRIDE)
        for start in (first, first + STRIDE):
            if (not starts or start > starts[-1]) and start <= m.start():
                starts.append(start)
    return starts


def added_spans(texts: list[str], base: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Sound spans that the tagger finds apart from the base spans."""
    places = [(n, start) for n, text in enumerate(texts) for start in windows(text)]
    marks: dict[int, dict[int, tuple[int, int]]] = {}
    centre = [min(i, WINDOW - 1 - i) for i in range(WINDOW)]
    for at in range(0, len(places), BLOCK_WINDOWS):
        block = places[at:at + BLOCK_WINDOWS]
        tags = tagger.decode(np.stack([encode(texts[n][s:s + WINDOW].ljust(WINDOW)) for n, s in block]))
        for (n, start), row in zip(block, tags.tolist()):
            own = marks.setdefault(n, {})
            for place, depth, tag in zip(range(start, start + WINDOW), centre, row):
                if depth > own.get(place, (-1, 0))[0]:
                    own[place] = (depth, tag)
    added: list[list[Span]] = [[] for _ in texts]
    for n, own in marks.items():
        text, run = texts[n], []
        for place in [*sorted(p for p, (_, tag) in own.items() if tag and p < len(text)), -9]:
            if run and (place != run[-1] + 1 or own[place][1] != own[run[0]][1]):
                kind, start, end = KINDS[own[run[0]][1] - 1], run[0], run[-1] + 1
                while start < end and not text[start].isalnum() and text[start] not in "(+":
                    start += 1
                while end > start and not text[end - 1].isalnum():
                    end -= 1
                found = text[start:end]
                if (_complete(kind, found) and _sound(kind, found)
                        and not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
                        and all(end <= b or start >= e for _, b, e in base[n])):
                    added[n].append((kind, start, end))
                run = []
            if place >= 0:
                run.append(place)
    return added


def _complete(kind: str, found: str) -> bool:
    """Whether a tagged string has every part that its kind needs."""
    if kind == "email":
        return bool(re.fullmatch(r"[^@]*\w[^@]*@[^@]*\w\s?\.\s?\w[^@]*", found))
    if kind == "ip":
        return len(re.findall("[0-9]+", found)) == 4
    return kind == "card" or len(re.sub("[^0-9]", "", found)) >= 10


def _rewritten(kind: str, found: str, rng: np.random.Generator) -> str:
    """Another way to write a span, which the fixed rules miss."""
    if kind == "email":
        return found.replace("@", rng.choice([" @ ", "@ ", " @"]))
    if kind == "ip":
        return found.replace(".", rng.choice([" . ", ". ", "-"]))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return rng.choice([".", "/", "  "]).join(re.findall(".{1,4}", digits))
    mark = rng.choice(["-", ".", " "])
    return rng.choice([f"({digits[-10:-7]}) ", digits[-10:-7] + mark]) + digits[-7:-4] + mark + digits[-4:]


def training_rows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags of windows from whole texts, half with rewritten spans."""
    rng = np.random.default_rng(seed)
    chars, tags = [], []
    for text in texts:
        spans = sorted(base_spans(text), key=lambda s: s[1])
        for rewrite in (False, True):
            parts, marks, at = [], [], 0
            for kind, start, end in spans:
                if start < at:
                    continue
                found = _rewritten(kind, text[start:end], rng) if rewrite else text[start:end]
                parts += [text[at:start], found]
                marks += [0] * (start - at) + [KINDS.index(kind) + 1] * len(found)
                at = end
            whole, marks = "".join([*parts, text[at:]]), np.array(marks + [0] * (len(text) - at))
            for m in list(_EVIDENCE.finditer(whole))[::7]:
                start = max(0, m.start() - int(rng.integers(WINDOW)))
                chars.append(encode(whole[start:start + WINDOW].ljust(WINDOW)))
                tags.append(np.pad(marks[start:start + WINDOW], (0, max(0, start + WINDOW - len(whole)))))
    return np.array(chars), np.array(tags, np.int64)


def fit(spark: SparkSession, docs: DataFrame, sample_rows: int = 1500, text_column: str = "text",
        steps: int = 300) -> Tagger | None:
    """Train the tagger on short passages around digits and @ signs.

    Learns from about ``sample_rows`` random ones of the distinct passages, one from each
    document.  Without any there is nothing to learn: None.
    """
    text = F.col(text_column).cast("string")
    passages = (docs.where(text.rlike("[0-9@]"))
                .select(F.regexp_extract(text, r"(?s).{0,80}[0-9@].{0,120}", 0).alias("passage")))
    distinct = materialize(spark, passages.distinct(), "passages")
    rows = distinct.where(F.rand(3) < sample_rows / max(distinct.count(), 1)).collect()
    if not rows:
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*training_rows([r.passage for r in rows]), steps=steps)
    return tagger


def _find(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    base = [base_spans(t) for t in texts]
    return base, added_spans(texts, base, tagger) if tagger else [[] for _ in texts]


def find(spark: SparkSession, docs: DataFrame, tagger: Tagger | None, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, and ``added`` for those that
    the tagger found) of every row, ordered by kind, then start.  Null and empty texts have
    none.  Base spans of different kinds may overlap; added ones overlap no base span."""
    shared = spark.sparkContext.broadcast(tagger)
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("added", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for base, added in zip(*_find(texts, shared.value)):
                own = [(*s, False) for s in base] + [(*s, True) for s in added]
                own.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "added"), s)) for s in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind_of)],
                                             names=["doc_id", "spans"])

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string"))
    return map_arrow(slim, run, "doc_id long, spans array<struct<kind: string, start: long, end: long, "
                                "added: boolean>>")


def redact(spark: SparkSession, docs: DataFrame, tagger: Tagger | None,
           text_column: str = "text") -> DataFrame:
    """``docs`` with each span in the text column replaced by its kind in brackets, such as
    ``[EMAIL]``.  Overlapping spans become one, named after the first.  Null stays null."""
    shared = spark.sparkContext.broadcast(tagger)
    column = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            clean = []
            for text, base, added in zip(texts, *_find([t or "" for t in texts], shared.value)):
                parts, at = [], 0
                for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [text[at:start], f"[{kind.upper()}]"]
                    at = max(at, end)
                clean.append(text if text is None else "".join([*parts, text[at:]]))
            columns = list(batch.columns)
            columns[column] = pa.array(clean, columns[column].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return map_arrow(docs, run, docs.schema)
