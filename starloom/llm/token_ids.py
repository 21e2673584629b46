"""Token ids of text columns, and texts of token id columns.

Ids are binary: little-endian unsigned 32-bit integers after each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.bpe import BpeTables, TextEncoder, slices


def _encoded(encoder: TextEncoder, texts: list[str | None]) -> list[bytes]:
    out = []
    for a, b in slices(texts):
        ids, counts = encoder.encode(texts[a:b])
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        out += [data[end - 4 * n : end] for end, n in zip(ends.tolist(), counts.tolist(), strict=True)]
    return out


def _decoder(tables: BpeTables) -> Callable[[bytes | None], str | None]:
    if tables.word_ends:
        raise ValueError("this tokenizer drops white space, so its ids do not hold the text")
    pieces = [n.encode("latin-1") for n in tables.names]
    return lambda ids: None if ids is None else b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode(text: Column, tokenizer_file: str) -> Column:
    """Ids of each text as the tokenizers library gives them, without added special tokens.

    Special strings inside a text get their own id. A null text counts as empty.
    """
    tables = BpeTables.from_file(tokenizer_file)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(tables)
        for batch in batches:
            yield pd.Series(_encoded(encoder, batch.tolist()), dtype=object)

    return run(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of each row of ids of a byte-level tokenizer, special tokens included.

    Bytes that are no valid UTF-8 become the replacement character. Null gives null.
    """
    tables = BpeTables.from_file(tokenizer_file)
    _decoder(tables)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = _decoder(tables)
        for batch in batches:
            yield pd.Series([text(ids) for ids in batch], dtype=object)

    return run(ids)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """``ids, decoded`` of each text, as ``encode`` and ``decode`` give them, by one Python worker for a task instead of two."""
    tables = BpeTables.from_file(tokenizer_file)
    _decoder(tables)

    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, text = TextEncoder(tables), _decoder(tables)
        for batch in batches:
            ids = _encoded(encoder, batch.tolist())
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([text(i) for i in ids], dtype=object)})

    return run(text)
