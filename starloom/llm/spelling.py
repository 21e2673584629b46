"""Spelling variants: words that differ by one inserted, deleted or replaced character.

All words form a trie, and all reversed words another. Their nodes are numbered,
so a place in a word is a pair of integers: the node of what stands before it and
the node of what follows. Two words differ by a replaced character if their pairs
around a skipped one are equal, and by an inserted one if the longer word's pair
around a skipped character equals the shorter word's pair at some place. As nodes
stand for texts exactly, equal pairs need no check.

A node that only one word passes can't be in an equal pair. So a word gives pairs
only as deep as it shares its path, which keeps long words cheap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordinal import with_ordinal

#: Latin-1 bytes of letters, A to Z in lower case; all others become blanks.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_ROWS = 20_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A to Z, and U+00C0 to U+00FF) in Latin-1; only A to Z are lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_AS_WORDS).split()


def count_words(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: how often each word occurs in the column ``text``; short and rare ones are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                seen.update(words_of(text))
            long = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= least_length]
            yield pd.DataFrame(long, columns=["word", "n"])

    return documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        low, n = (middle, n) if a[:middle] == b[:middle] else (low, middle)
    return low


def _boundaries(sorted_words: DataFrame, column: str) -> dict[int, tuple[str, list[int]]]:
    """For each partition with words: what its first word shares with the word before it, and the numbers of those nodes.

    Nodes that reach over a boundary get their numbers here, so that all
    partitions use the same. The driver gets two words of each partition.
    """
    ends = sorted_words.groupBy(F.spark_partition_id().alias("part")).agg(F.min(column).alias("first"), F.max(column).alias("last"))
    found, last, shared, nodes, new = {}, "", "", [0], 1
    for row in sorted(ends.collect()):
        text = row["first"][: _common(last, row["first"])]
        known = _common(shared, text) + 1
        nodes = nodes[:known] + list(range(new, new + len(text) + 1 - known))
        new += len(text) + 1 - known
        found[row["part"]], shared, last = (text, nodes), text, row["last"]
    return found


def trie_nodes(words: DataFrame, column: str) -> DataFrame:
    """Adds ``nodes``: the numbers of the trie nodes along each word of ``column``, from the root, as far as another word shares them.

    The words are distinct. Equal prefixes have the same number, others different ones.
    """
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = words.repartitionByRange(n, column).sortWithinPartitions(column).withColumn("_part", F.spark_partition_id()).checkpoint()
    boundaries = _boundaries(ranged, column)
    after = dict(pairwise([*sorted(boundaries), None]))
    names = ranged.columns[:-1]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        first = next(rows, None)
        if first is None:
            return
        before, nodes = boundaries[first[-1]]
        end, end_nodes = boundaries.get(after[first[-1]], ("", [0]))
        new, at = first[-1] + 1 << 40, names.index(column)

        def numbered() -> Iterator[tuple]:
            nonlocal nodes, new
            shared = len(before)
            for row, following in pairwise(chain([first], rows, [None])):
                word = row[at]
                over = _common(word, end)
                ahead = over if following is None else _common(word, following[at])
                # Only nodes that another word shares get a number.
                known, size = min(shared + 1, len(nodes)), max(shared, ahead) + 1
                nodes = nodes[:known] + list(range(new, new + size - known))
                new += max(size - known, 0)
                nodes[: over + 1] = end_nodes[: over + 1]
                yield *row[:-1], nodes
                shared = ahead

        found = numbered()
        while part := list(islice(found, _ROWS)):
            yield pd.DataFrame(part, columns=[*names, "nodes"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema[:-1])
    return ranged.mapInPandas(number, f"{types}, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, form_id, form_n`` for each row of ``id, word, n`` that has near words.

    Near words differ by one character. The form is the one of them with the
    largest n, and of these the one with the smallest id.
    """
    forward = trie_nodes(words, "word").withColumnRenamed("nodes", "before").withColumn("reversed", F.reverse("word"))
    both = trie_nodes(forward.select("id", "n", "before", "reversed"), "reversed")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for id_, n, before, word, after in zip(*(batch[c] for c in ("id", "n", "before", "reversed", "nodes")), strict=True):
                size = len(word)
                # The node before place i and the node after it, for all places where both are shared.
                for i in range(max(size - len(after) + 1, 0), min(len(before), size + 1)):
                    found.append((before[i], after[size - i], id_, -n, True, False))
                for i in range(max(size - len(after), 0), min(len(before), size)):
                    # Of equal neighbouring characters any may go; only the first counts.
                    first = i == 0 or word[size - 1 - i] != word[size - i]
                    found.append((before[i], after[size - 1 - i], id_, -n, False, first))
            yield pd.DataFrame(found, columns=["before", "after", "id", "less", "whole", "first"])

    places = both.mapInPandas(pairs, "before long, after long, id long, less long, whole boolean, first boolean")
    # At most one whole word and one word for each letter share a pair.
    groups = places.groupBy("before", "after").agg(F.array_sort(F.collect_list(F.struct("less", "id", "whole", "first"))).alias("group")).filter(F.size("group") > 1)
    near = "filter(group, x -> x.id != one.id and if(x.whole, one.first, not one.whole or x.first))"
    linked = groups.select("group", F.explode("group").alias("one")).select("one.id", F.expr(near).alias("near")).filter(F.size("near") > 0)
    best = F.min(F.struct(F.col("near")[0]["less"].alias("less"), F.col("near")[0]["id"].alias("id")))
    found = linked.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), best.alias("best"))
    return found.select("id", "n_near", F.col("best.id").alias("form_id"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root_id`` for each row of ``id, form_id``: the end of the chain of forms.

    Each round doubles how far a word sees, so long chains take few rounds.
    """
    links = forms.select("id", F.col("form_id").alias("root_id")).checkpoint()
    while True:
        ahead = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        links = links.join(ahead, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of distinct ``word`` and ``n``.

    ``form`` is the most frequent word that differs by one character (of several,
    the first in code-point order), if it occurs ``least_ratio`` times as often;
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    numbered = with_ordinal(words.select("word", "n"), ["word"], "id")
    near = numbered.join(near_words(numbered), "id", "left")
    is_form = F.col("form_n") >= least_ratio * F.col("n")
    found = near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form_id", "form_n")]).checkpoint()
    roots = _roots(found.filter("form_id is not null"))
    name = lambda kind: numbered.select(F.col("id").alias(f"{kind}_id"), F.col("word").alias(kind))
    # Only words with a form look for names, so no key stands for all the others.
    formed = found.filter("form_id is not null").join(roots, "id").join(name("form"), "form_id").join(name("root"), "root_id")
    alone = found.filter("form_id is null").withColumn("form", F.lit(None).cast("string")).withColumn("root", F.col("word"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return formed.select(columns).unionByName(alone.select(columns))
