"""Repeated passages across and within texts, by a sparse enhanced suffix array.

A passage counts from 100 bytes. Every 100-byte string has an anchor: the place
of its 24-byte substring with the smallest hash. Equal strings have equal anchors
at equal places, so only suffixes that start at an anchor which occurs more than
once are compared.

Suffixes with the same anchor are sorted, and a stack scan over the common prefixes
of neighbours finds the intervals that share a prefix. The members of an interval are
then told apart by the bytes before the anchor, in the same way: where those differ,
a repeat ends on the left. So each repeat comes out with all its occurrences.

Suffixes with equal surroundings, which most repeats consist of, go into the sort as
one; a hash finds them. All but the first are occurrences of all its repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.bpe import slices
from starloom.llm.rows import has_own_ids, with_row_ids
from starloom.llm.runs import map_groups
from starloom.llm.words import _BASE, _BYTE_VALUES, _INVERSE, _powers, mix

#: Bytes of a passage, of the substring that anchors it, and those that can stand before the anchor.
PASSAGE, ANCHOR = 100, 24
BEFORE = PASSAGE - ANCHOR
_PLACE = np.uint64((1 << 24) - 1)


def anchors(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For all passages of some texts: the number of the text, the anchor's place in it, and its hash.

    Then how many bytes before and after that place the passages with this anchor take up,
    and a hash of those bytes.
    """
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(parts), np.uint8)
    found = [np.zeros((0, 3), np.int64)]
    hashes = [np.zeros((0, 2), np.uint64)]
    # Spans overlap by a passage; within one, a place fits into 24 bits.
    for start in range(0, max(len(data) - PASSAGE + 1, 0), 1 << 21):
        span = data[start : start + (1 << 21) + PASSAGE - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[span] * _powers(_BASE, len(span)), dtype=np.uint64)])
        shift = _powers(_INVERSE, len(span) - ANCHOR + 1)
        own = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * shift)
        key = own & ~_PLACE | np.arange(len(own), dtype=np.uint64)
        # The least key of each run of places: from its block's end and the next block's start.
        width = BEFORE + 1
        padded = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(key)] = key
        grid = padded.reshape(-1, width)
        up_to, since = np.minimum.accumulate(grid, 1).ravel(), np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
        n = len(span) - PASSAGE + 1
        least = np.minimum(since[:n], up_to[width - 1 : width - 1 + n])
        first = np.arange(start, start + n)
        text = np.searchsorted(ends, first, side="right")
        inside = first + PASSAGE <= ends[np.minimum(text, len(ends) - 1)]
        place = np.where(inside, (least & _PLACE).astype(np.int64), -1)
        # Passages with the same anchor start at consecutive places.
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(starts[1:], n) - 1
        own_places = place[starts]
        kept = own_places >= 0
        found.append(np.stack([own_places, own_places - starts, last + PASSAGE - own_places], 1)[kept] + [start, 0, 0])
        starts, last, own_places = starts[kept], last[kept], own_places[kept]
        around = mix((sums[last + PASSAGE] - sums[starts]) * shift[starts] + (own_places - starts).astype(np.uint64))
        hashes.append(np.stack([own[own_places], around], 1))
    at, before, after = np.concatenate(found).T
    own, around = np.concatenate(hashes).astype(np.int64).T
    text = np.searchsorted(ends, at, side="right")
    return text, at - (ends - sizes)[text], own, before, after, around


def _shared(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many leading bytes two rows share, up to ``most``."""
    differs = a != b
    return np.minimum(np.where(differs.any(1), differs.argmax(1), a.shape[1]), most)


def intervals(common: Iterable[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes of sorted rows, by a stack scan: depth, first row, and the row after the last.

    ``common`` has what each row shares with the next one. An interval has all rows
    that share ``depth`` values, at least ``least``; inner intervals come first.
    """
    growing: list[tuple[int, int]] = []
    for end, shared in enumerate(chain(common, [-1]), 1):
        start = end - 1
        while growing and growing[-1][0] > shared:
            depth, start = growing.pop()
            yield depth, start, end
        if shared >= least and (not growing or growing[-1][0] < shared):
            growing.append((shared, start))


def maximal_repeats(group: np.ndarray, before: np.ndarray, n_before: np.ndarray, after: np.ndarray, n_after: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """The passages that occurrences of an anchor share: bytes before and after its start, and all rows that have them.

    ``group`` numbers the rows' anchors; ``before`` has the bytes before the anchor,
    nearest first. No passage can grow on either side without losing a row, within
    the bytes that are given.
    """
    suffix = np.ascontiguousarray(after).view(f"S{PASSAGE}").ravel()
    rows = np.lexsort((n_after, suffix, group))
    one, other = rows[:-1], rows[1:]
    common = np.where(group[one] == group[other], _shared(after[one], after[other], np.minimum(n_after[one], n_after[other])), 0).tolist()
    # The bytes before an anchor as one number, with their count in the last byte: sorted like the bytes.
    data, sizes = np.ascontiguousarray(before[rows]).tobytes(), n_before[rows].tolist()
    lefts = [int.from_bytes(data[i * BEFORE : (i + 1) * BEFORE]) << 8 | n for i, n in enumerate(sizes)]
    names = rows.tolist()
    for depth, start, end in intervals(common, ANCHOR):
        need = PASSAGE - depth
        members = [i for i in range(start, end) if sizes[i] >= need]
        if len(members) < 2:
            continue
        # Rows of one branch share more than ``depth`` bytes.
        branch = dict(zip(range(start, end), accumulate((c == depth for c in common[start : end - 1]), initial=0), strict=True))
        members.sort(key=lefts.__getitem__)
        pairs = list(pairwise(members))
        extended = [min(BEFORE - (((lefts[i] ^ lefts[j]) >> 8).bit_length() + 7) // 8, sizes[i], sizes[j]) for i, j in pairs]
        changes = list(accumulate((branch[i] != branch[j] for i, j in pairs), initial=0))
        # Each interval ends where the bytes further left differ. With one branch only, the passage could grow to the right.
        for left, first, last in intervals(extended, need):
            if changes[last - 1] > changes[first]:
                yield left, depth, [names[i] for i in members[first:last]]


def _sides(rows: pd.DataFrame, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``maximal_repeats`` takes, from rows of whole groups with ``before`` and ``after`` as bytes."""
    sides = [np.repeat(np.arange(len(starts) - 1), np.diff(starts))]
    for name, size, step in (("before", BEFORE, -1), ("after", PASSAGE, 1)):
        own = rows[name].tolist()
        sides += [np.frombuffer(b"".join(x[::step].ljust(size, b"\0") for x in own), np.uint8).reshape(-1, size), np.fromiter(map(len, own), np.int64, len(own))]
    return tuple(sides)


# One number for an anchor's place and both reaches keeps the large shuffle of all places small.
_AT = "if(at < 0, ~at, at)"
_PLACE_OF = f"shiftright({_AT}, 16)"
_START = f"{_PLACE_OF} - (shiftright({_AT}, 8) & 255)"
_END = f"{_PLACE_OF} + ({_AT} & 255)"


def _places(documents: DataFrame) -> DataFrame:
    """``anchor, context, doc_id, at`` of all anchors. Equal contexts mean equal surroundings.

    ``at`` is inverted if the same task has met equal surroundings in an earlier
    place. Such a row needs no comparison and gets an anchor of its own, so a
    passage that a large share of all texts have doesn't fill one partition.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id")
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for a, b in slices(texts):
                text, at, own, before, after, around = anchors([t.encode() for t in texts[a:b]])
                doc_id, place = ids[a:b][text], at << 16 | before << 8 | after
                order = np.lexsort((at, text, around))
                again = order[1:][around[order[1:]] == around[order[:-1]]]
                own[again] = mix(mix(doc_id[again].astype(np.uint64)) + place[again].astype(np.uint64)).astype(np.int64)
                place[again] = ~place[again]
                yield pd.DataFrame({"anchor": own, "context": around, "doc_id": doc_id, "at": place})

    texts = documents.select("doc_id", "text").filter(F.octet_length("text") >= PASSAGE)
    return texts.mapInPandas(find, "anchor long, context long, doc_id long, at long")


def _compared(documents: DataFrame, seen: DataFrame) -> DataFrame:
    """The suffixes to sort: the first place of each context whose anchor has others, with the bytes around it."""

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch[batch["at"].notna()]
            sizes = found["at"].map(len).astype(int)
            # Many texts' places at a time, as a frame for each text would cost more than the work itself.
            for _, part in found.groupby(sizes.cumsum() // 50_000):
                own, around, at = (np.concatenate(part[name].tolist()) for name in ("anchor", "context", "at"))
                texts = np.repeat(np.array([t.encode() for t in part["text"]], object), sizes[part.index])
                places = (at >> 16).tolist()
                yield pd.DataFrame({
                    "anchor": own, "context": around, "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes[part.index]), "at": places,
                    "before": [t[i - n : i] for t, i, n in zip(texts, places, (at >> 8 & 255).tolist(), strict=True)],
                    "after": [t[i : i + n] for t, i, n in zip(texts, places, (at & 255).tolist(), strict=True)]})

    of_anchor = Window.partitionBy("anchor").orderBy("context", "doc_id", "at")
    firsts = seen.filter("not again").select("*", F.lag("at").over(of_anchor).alias("last"), F.lead("at").over(of_anchor).alias("next"))
    shared = firsts.filter("last is not null or next is not null")
    found = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "context", "at")).alias("found"))
    # An outer join, like the one in cut_repeats, so that both read one shuffle of the texts.
    joined = documents.select("doc_id", "text").join(found, "doc_id", "left").select(
        "doc_id", F.when(F.col("found").isNotNull(), F.col("text")).alias("text"), "found.anchor", "found.context", "found.at")
    return joined.mapInPandas(surround, "anchor long, context long, doc_id long, at long, before binary, after binary")


def _seen(places: DataFrame) -> DataFrame:
    """Adds ``again``: whether an earlier place has the same context."""
    # The window over anchors needs the same order, so each partition is sorted once.
    alike = Window.partitionBy("anchor", "context").orderBy("doc_id", "at")
    return places.repartition("anchor").withColumn("again", (F.col("at") < 0) | F.lag("at").over(alike).isNotNull())


def repeat_groups(documents: DataFrame) -> DataFrame:
    """``first_doc_id, first_start, doc_id, start, end``: every occurrence of every repeat, the first one included.

    A repeat is named by its first occurrence and its length. It has at least 100
    bytes and can't grow on either side without losing an occurrence, or else it
    reaches as far as the 100-byte passages with its anchor do; longer repeats come
    as several that overlap. Each repeated 100-byte string lies in a repeat that
    has just as many occurrences. Each row needs a ``doc_id`` of its own.
    """

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        sides, out = _sides(rows, starts), [np.zeros((0, 4), np.int64)]
        for left, right, members in maximal_repeats(*sides):
            out.append(np.array([(min(members), i, left, right) for i in members]))
        first, member, left, right = np.concatenate(out).T
        ids, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        return pd.DataFrame({
            "first_doc_id": ids[first], "first_start": at[first] - left, "context": rows["context"].to_numpy()[member],
            "left": left, "right": right, "whole": (left == sides[2][member]) & (right == sides[4][member])})

    places = _places(documents).checkpoint()
    shared = map_groups(_compared(documents, _seen(places)), ["anchor"], compare, "first_doc_id long, first_start long, context long, left long, right long, whole boolean", order=("doc_id", "at")).checkpoint()
    # Copies with all their surroundings are a repeat too, unless one that was compared says the same.
    place = F.expr(_PLACE_OF)
    copies = places.groupBy("context").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", place.alias("place"), F.expr(_START).alias("start"), F.expr(_END).alias("end"))).alias("f")).filter("n > 1")
    alone = copies.join(shared.filter("whole").select("context"), "context", "left_anti").select(
        F.col("f.doc_id").alias("first_doc_id"), F.col("f.start").alias("first_start"), "context", (F.col("f.place") - F.col("f.start")).alias("left"), (F.col("f.end") - F.col("f.place")).alias("right"))
    members = places.select("context", "doc_id", place.alias("place"))
    found = shared.drop("whole").union(alone).join(members, "context")
    return found.select("first_doc_id", "first_start", "doc_id", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end")).distinct()


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: bytes covered by passages that start earlier, in an earlier text or the same. Spans overlap."""

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        left, right = [0] * len(rows), [0] * len(rows)
        for before, after, members in maximal_repeats(*_sides(rows, starts)):
            first = min(members)
            for i in members:
                if i != first:
                    left[i], right[i] = max(left[i], before), max(right[i], after)
        hit, at = np.flatnonzero(right), rows["at"].to_numpy()
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[hit], "start": (at - left)[hit], "end": (at + right)[hit]})

    seen = _seen(_places(documents))
    copies = seen.filter("again").select("doc_id", F.expr(_START).alias("start"), F.expr(_END).alias("end"))
    return copies.union(map_groups(_compared(documents, seen), ["anchor"], compare, "doc_id long, start long, end long", order=("doc_id", "at")))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for each row of ``doc_id, text``.

    ``spans`` are the maximal runs of bytes covered by passages that start
    earlier, ``kept`` is the rest as binary. Passages are judged on the texts as
    given, not on what is left of them. A null text counts as empty. Rows that
    share a doc_id, or have none, are texts of their own; those without come last.
    """
    if not has_own_ids(documents):
        rows = with_row_ids(documents.select("doc_id", "text"))
        own = cut_repeats(rows.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
        return rows.select("row_id", "doc_id").join(own, "row_id").drop("row_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
                data, spans = (text or "").encode(), []
                for start, end in sorted((f["start"], min(f["end"], len(data))) for f in (found if found is not None else ())):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    elif start < end:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
