"""Finding benchmark passages in training documents, small edits included."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick

GRAM = 12
EDITS = 0.07
BLOCK_CHARS = 1_000_000
SLICE_CHARS = 250_000
PAIRS_AT_ONCE = 2_000_000
COST = 1 << 20  # one edit, in numbers that also carry where an alignment starts
FILTER_BITS = 22


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``, ASCII letters in lower case."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int32)
    return codes + 32 * ((codes >= 65) & (codes <= 90))


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` code points from each place on."""
    base, hashes, length = np.uint64(0x9E3779B97F4A7C15), codes.astype(np.uint64), 1
    total, covered = None, 0
    while True:  # windows of 1, 2, 4 ... code points, joined as the bits of ``gram`` say
        if gram & length:
            if total is None:
                total = hashes
            else:
                rest = hashes[covered:]
                total = total[:len(rest)] * np.uint64(pow(int(base), length, 1 << 64)) + rest
            covered += length
        if covered == gram:
            return total[:max(0, len(codes) - gram + 1)]
        hashes = hashes[:-length] * np.uint64(pow(int(base), length, 1 << 64)) + hashes[length:]
        length *= 2


class Passages(NamedTuple):
    """Benchmark passages with an index of their q-grams."""

    ids: list
    codes: list[np.ndarray]
    budgets: np.ndarray  # edits allowed
    needed: np.ndarray  # q-grams that a region within the budget shares at least
    hashes: np.ndarray  # distinct q-grams, sorted
    first: np.ndarray  # where the places of each one begin
    passage: np.ndarray
    place: np.ndarray
    seen: np.ndarray  # whether any q-gram has these leading bits


def index_passages(passages: Sequence[tuple[object, str]], gram: int, edits: float) -> Passages:
    """Index ``passages`` (id, text); texts shorter than ``gram`` are left out."""
    passages = [(name, codes) for name, text in passages if len(codes := code_points(text)) >= gram]
    lengths = np.array([len(codes) for _, codes in passages], np.int64)
    # By the q-gram lemma k edits spoil at most k * q of the q-grams; one must be left.
    budgets = np.minimum((lengths * edits).astype(np.int64), (lengths - gram) // gram)
    every = [gram_hashes(codes, gram) for _, codes in passages] or [np.zeros(0, np.uint64)]
    hashes = np.concatenate(every)
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[distinct >> np.uint64(64 - FILTER_BITS)] = True
    return Passages(
        [name for name, _ in passages], [codes for _, codes in passages], budgets,
        lengths - gram + 1 - budgets * gram, distinct, np.append(first, len(hashes)),
        np.repeat(np.arange(len(passages)), [len(h) for h in every][:len(passages)])[order],
        np.concatenate([np.arange(len(h)) for h in every])[order], seen)


def candidate_bands(codes: np.ndarray, index: Passages, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages and first diagonals of the bands that share enough q-grams.

    A diagonal is the place in the text less the place in the passage.  Within k
    edits, shared q-grams lie on at most k + 1 neighbouring diagonals; bands are
    twice as wide and overlap by half, so one of them holds all of these.
    """
    hashes = gram_hashes(codes, gram)
    at = np.flatnonzero(index.seen[hashes >> np.uint64(64 - FILTER_BITS)])
    slot = np.minimum(np.searchsorted(index.hashes, hashes[at]), len(index.hashes) - 1)
    real = index.hashes[slot] == hashes[at]
    at, slot = at[real], slot[real]
    copies = index.first[slot + 1] - index.first[slot]
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.searchsorted(np.cumsum(copies), np.arange(0, copies.sum(), PAIRS_AT_ONCE), side="right")
    for part in np.split(np.arange(len(at)), cuts[1:]):
        many = copies[part]
        pair = np.repeat(index.first[slot[part]], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        passage = index.passage[pair]
        width = index.budgets[passage] + 1
        band = (np.repeat(at[part], many) - index.place[pair]) // width
        # Negative bands, of texts that begin within a passage, are shifted into range.
        own = passage << 40 | (band + (1 << 32))
        keys, where = np.unique(np.concatenate([keys, own, own - 1]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, np.ones(2 * len(own), np.int64)])).astype(np.int64)
    keys = keys[counts >= index.needed[keys >> 40]]
    passage = keys >> 40
    return passage, ((keys & ((1 << 40) - 1)) - (1 << 32)) * (index.budgets[passage] + 1)


def align(codes: np.ndarray, index: Passages, passage: np.ndarray, diagonal: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits, start and end of the best alignment of each whole passage within its band."""
    lengths = np.array([len(index.codes[p]) for p in passage])
    widths = 2 * (index.budgets[passage] + 1)
    wide, long = int(widths.max()), int(lengths.max())
    wanted = np.zeros((len(passage), long), np.int32)
    for row, p in enumerate(passage):
        wanted[row, :lengths[row]] = index.codes[p]
    across = np.arange(wide)
    outside = across >= widths[:, None]
    barred = np.int64(COST) * (1 << 20)
    padded = np.concatenate([np.full(wide, -1, np.int32), codes, np.full(long + 2 * wide, -1, np.int32)])
    base = np.clip(diagonal + wide, 0, None)[:, None] + across
    # Cell j is diagonal + j; its value is edits * COST + the cell where the alignment began.
    cells = np.where(outside, barred, across)
    best = np.zeros(len(passage), np.int64)
    end = np.zeros(len(passage), np.int64)
    for i in range(long):
        read = padded[np.minimum(base + i, len(padded) - 1)]
        skipped = np.concatenate([cells[:, 1:], np.full((len(cells), 1), barred)], axis=1) + COST
        cells = np.minimum(cells + COST * (read != wanted[:, i, None]), skipped)
        cells = np.minimum.accumulate(cells - across * COST, axis=1) + across * COST
        cells = np.where(outside, barred, cells)
        if (done := lengths == i + 1).any():
            end[done] = cells[done].argmin(axis=1)
            best[done] = cells[done].min(axis=1)
    return best // COST, diagonal + best % COST, diagonal + end + lengths


def passages_in(texts: Sequence[str], index: Passages, gram: int) -> dict[tuple[int, int], tuple[int, int, int]]:
    """By text and passage number: the fewest edits, and where that region starts and ends."""
    gap = np.full(int(index.budgets.max(initial=0)) + 1, -1, np.int32)  # no alignment within budget spans it
    parts, starts, sizes, at = [], [], [], 0
    for text in texts:
        codes = code_points(text)
        starts.append(at)
        sizes.append(len(codes))
        parts += [codes, gap]
        at += len(codes) + len(gap)
    codes = np.concatenate(parts) if parts else gap
    if len(codes) < gram or not index.ids:
        return {}
    passage, diagonal = candidate_bands(codes, index, gram)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for some in np.array_split(np.arange(len(passage)), math.ceil(len(passage) / 256)) if len(passage) else []:
        edits, start, end = align(codes, index, passage[some], diagonal[some])
        for p, e, s, t in zip(passage[some], edits, start, end, strict=True):
            if e <= index.budgets[p]:
                # An alignment may begin in the gap before its text, but its last character is never before the text.
                text = int(np.searchsorted(starts, t - 1, side="right")) - 1
                region = int(e), int(max(s - starts[text], 0)), int(min(t - starts[text], sizes[text]))
                found[text, int(p)] = min(region, found.get((text, int(p)), region))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", gram: int = GRAM,
                  edits: float = EDITS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The benchmark passages that documents contain, with up to ``edits`` edits per character.

    A passage is found if the whole of it aligns with some region of the text
    within its edit budget, ASCII case aside.  Regions are found by the q-gram
    lemma, so none is missed, and then verified by banded alignment.

    Returns one row per document row and passage found in it: the id, the item's
    id, ``start`` and ``end`` of the closest region in code points, and ``edits``.
    Null and empty texts contain nothing; passages shorter than ``gram``
    characters cannot be told from ordinary text and are left out; of passages with
    equal texts the smallest id is reported.  Passages are sent to the tasks in blocks of
    about ``block_chars`` characters, each compared with all documents.  Other
    columns are ignored.
    """
    items = (pick(benchmark, item=item_col, text=item_text_col).where(F.length("text") >= gram)
             .groupBy("text").agg(F.min("item").alias("item")))
    docs = pick(docs, id=id_col, text=text_col)
    types = (f"id {docs.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
             "start long, end long, edits long")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = index_passages(sorted((row.item, row.text) for row in rows), gram, edits)
        found.append(docs.where(F.length("text") >= 1).mapInArrow(_scan(index, gram, rows), types))
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_col, "item": item_col})


def _scan(index: Passages, gram: int, rows: list):
    kind = pa.array([row.item for row in rows]).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            for part in np.split(np.arange(batch.num_rows), np.searchsorted(
                    lengths, np.arange(SLICE_CHARS, lengths[-1], SLICE_CHARS)) if len(lengths) else []):
                if len(part):
                    own = batch.slice(int(part[0]), len(part))
                    found = passages_in(own.column("text").to_pylist(), index, gram)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("id").take(pa.array([text for text, _ in found], pa.int32())),
                         pa.array([index.ids[p] for _, p in found], kind),
                         *(pa.array([region[i] for region in found.values()], pa.int64()) for i in (1, 2, 0))],
                        names=["id", "item", "start", "end", "edits"])

    return run


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage that a document contains."""
    return find_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                         spark.read.parquet(f"{tables}/benchmark.parquet"))
