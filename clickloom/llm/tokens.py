"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from clickloom.llm.arrays import iter_chunks, lengths_to_offsets
from clickloom.llm.corpus import doc_id, text_or_empty
from clickloom.llm.words import split_words

TOKEN_ID_BYTES = 4
WORD_CACHE_SIZE = 500_000

# Sample text used to detect whether a tokenizer ignores whitespace between words.
WHITESPACE_PROBE_TEXT = " It's a\tprobe,\n\nof  2 (two)\r\nlignes.\vÉté\f! "

CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    | {"ids": pa.binary()}
)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split into chunks of up to `max_tokens`.

    Each chunk has a `doc_id`, an index (`piece`), a token offset (`start`), a `length`, and `ids`
    packed as little-endian uint32. Null or empty text yields only the EOS token. Null document IDs
    and duplicate rows are encoded normally, and extra columns are ignored. `tokenizer_file`, in the
    `tokenizers` library format, is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in iter_chunks(batches):
            encoded = broadcast_state.value["encoder"].encode(batch["text"])
            chunks = [
                (document_id, *chunk)
                for document_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                for chunk in _split_into_chunks(
                    ids + _pack_ids([eos_token_id]), max_tokens
                )
            ]
            yield pa.record_batch(list(zip(*chunks)), schema=CHUNK_SCHEMA)

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode_batches, from_arrow_schema(CHUNK_SCHEMA)
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        probe = WHITESPACE_PROBE_TEXT.encode()
        self.by_word = self._each([probe]) == [b"".join(self._each(probe.split()))]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._each(texts.cast(pa.large_binary()).to_pylist())
        words = split_words(texts, lower=False)
        ids = pa.array(self._words(words.spellings()), pa.binary()).take(words.codes)
        ids_by_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(words.counts), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(cache_misses, self._each([words[i] for i in cache_misses])):
            encoded[i] = ids
            if len(self.known) < WORD_CACHE_SIZE and len(ids) <= 16 * TOKEN_ID_BYTES:
                self.known[words[i]] = ids
        return encoded

    def _each(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_into_chunks(
    ids: bytes, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    for index, start in enumerate(range(0, len(ids) // TOKEN_ID_BYTES, max_tokens)):
        chunk = ids[start * TOKEN_ID_BYTES : (start + max_tokens) * TOKEN_ID_BYTES]
        yield index, start, len(chunk) // TOKEN_ID_BYTES, chunk
