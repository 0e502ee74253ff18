"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections import deque
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlens.llm.expressions import text_or_empty
from wardlens.llm.words import (
    SLICE_BYTES,
    run_indices_and_offsets,
    release_memory,
    slice_by_bytes,
    split_words,
)

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "word_bpe_49k.json"

PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

# Size limit of each worker's word-to-ids cache. The oldest entries are evicted first.
_MEMORY_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 200


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    piece_tokens: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Encode each text, append ``eod_id``, and split the ids into pieces of ``piece_tokens``.

    ``tokenizer_file`` is read on the driver only, and defaults to ``word_bpe_49k.json`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (packed little-endian uint32). Only a document's last piece can be short.
    Null or empty text encodes to just ``eod_id``. Every row is treated as a document, even with a
    duplicate or null id, and other columns are ignored. Empty input returns no rows.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # A reused worker may still hold memory from earlier operators.
        release_memory()
        # Broadcast values persist across a worker's tasks, so the encoder's word cache is reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                Tokenizer.from_str(broadcast.value["json"])
            )
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 4 * SLICE_BYTES):
                ids, counts = broadcast.value["encoder"].encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(counts), eod_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids, counts + 1, piece_tokens
                )
            release_memory()

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_partition, PIECE_FIELDS)


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching applies to tokenizers that lowercase, drop whitespace, split letters from punctuation
    and use an end-of-word suffix. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known: deque[pa.RecordBatch] = deque()
        self._ends_word: dict[str, bool] = {}

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        expected_ids = [id_ for part in ("a", ".!", "b") for id_ in self._ids(part)]
        self._by_word = bool(suffix) and self._ids(" A.!\n b") == expected_ids
        self._is_marked = np.zeros(tokenizer.get_vocab_size(), bool)
        if self._by_word:
            word_end_ids = [
                id_
                for token, id_ in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            self._is_marked[word_end_ids] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*per_text), ID_TYPE), np.array(
                [len(ids) for ids in per_text]
            )

        words = split_words(texts)
        part_ids = self._look_up(
            pa.concat_arrays(self._part_closing_marks(words.vocabulary))
        )
        heads = part_ids[: len(words.vocabulary)]
        tails = part_ids[len(words.vocabulary) :]
        vocab_ids = pc.binary_join_element_wise(
            heads, tails, pa.scalar(b"", pa.large_binary())
        )
        encoded = vocab_ids.take(words.codes)
        _, offsets, data = encoded.buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(encoded) + 1)[words.bounds]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data, ID_TYPE, ends[-1]), np.diff(ends)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _part_closing_marks(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split "Word," into "word" and ",". Only letters followed by punctuation are split."""
        stripped = pc.ascii_rtrim(words, punctuation)
        last_chars = pc.utf8_slice_codeunits(stripped, -1).dictionary_encode()
        can_end = pa.array(
            map(self._can_end_word, last_chars.dictionary.to_pylist()), pa.bool_()
        )
        can_split = pc.and_(
            pc.utf8_is_alpha(stripped), can_end.take(last_chars.indices)
        )
        needs_split = pc.and_(can_split, pc.not_equal(stripped, words))
        trailing_punct = pc.replace_substring_regex(
            words.filter(needs_split), "^[^[:punct:]]+", ""
        )
        tails = pc.replace_with_mask(
            pa.repeat(pa.scalar("", words.type), len(words)),
            needs_split,
            trailing_punct,
        )
        return pc.if_else(can_split, pc.ascii_lower(stripped), words), tails

    def _can_end_word(self, letter: str) -> bool:
        """Check whether punctuation after ``letter`` can be encoded separately.

        A few letters normalize to a separate accent, which would merge with the punctuation.
        """
        if letter not in self._ends_word:
            self._ends_word[letter] = self._ids(f"{letter}.") == self._ids(
                f"{letter} ."
            )
        return self._ends_word[letter]

    def _look_up(self, parts: pa.Array) -> pa.Array:
        parts = parts.cast(pa.large_string())
        distinct = parts.unique()
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hits = cache.filter(pc.is_in(cache["word"], distinct))
        new_entries = self._encode_new(
            distinct.filter(pc.invert(pc.is_in(distinct, hits["word"])))
        )
        self._remember(new_entries)
        entries = pa.concat_batches([*hits.to_batches(), new_entries])
        return entries["ids"].take(pc.index_in(parts, entries["word"]))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache entries as Arrow batches; Python objects would take three times the memory."""
        if self._known and self._known[-1].nbytes < SLICE_BYTES:
            entries = pa.concat_batches([self._known.pop(), entries])
        self._known.append(entries)
        while sum(batch.nbytes for batch in self._known) > _MEMORY_BYTES:
            self._known.popleft()

    def _encode_new(self, parts: pa.Array) -> pa.RecordBatch:
        is_alpha = pc.utf8_is_alpha(parts)
        words = parts.filter(is_alpha)
        non_alpha = parts.filter(pc.invert(is_alpha))
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL)
            ids += self._encode_together(batch.to_numpy(zero_copy_only=False))
        ids += self._encode_apart(non_alpha.to_numpy(zero_copy_only=False))
        return pa.record_batch(
            [pa.concat_arrays([words, non_alpha]), ids], _WORD_CACHE_SCHEMA
        )

    def _encode_apart(self, parts: np.ndarray) -> list[bytes]:
        return [np.array(self._ids(part), ID_TYPE).tobytes() for part in parts]

    def _encode_together(self, words: np.ndarray) -> list[bytes]:
        """Encode words in one call and split at end-of-word tokens if each word has exactly one."""
        ids = np.array(self._ids(" ".join(words)), ID_TYPE)
        ends = ((np.flatnonzero(self._is_marked[ids]) + 1) * ID_TYPE.itemsize).tolist()
        if len(ends) != len(words):
            return self._encode_apart(words)
        return list(map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = run_indices_and_offsets(-(-counts // piece_tokens))
    lengths = np.minimum(counts[doc_idx] - piece_idx * piece_tokens, piece_tokens)
    offsets = np.concatenate([[0], np.cumsum(lengths * ID_TYPE.itemsize)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * piece_tokens,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
