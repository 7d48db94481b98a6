"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import pre_tokenizers

from snaptrail.llm.blocks import map_blocks
from snaptrail.llm.columns import array_or_empty, text_or_empty, with_struct_fields
from snaptrail.llm.vocabularies import read_file

# The pre-tokenization pattern that all byte-level vocabularies are trained with.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Every code point below U+0378 is assigned.
MAYBE_UNASSIGNED = re.compile(r"[^\x00-\u0377]")
# UTF-8 lead bytes of all whitespace characters. Some other characters share these bytes.
MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

NO_MERGE = 0xFFFFFFFF
# Sentinel that pads both ends of a word and is never merged.
BOUNDARY_ID = -1
SHORT_WORD_BYTES = 128
BLOCK_IDS = 1 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BytePairTokenizer:
    """Byte-level BPE tokenizer built from a vocabulary, ranked merge rules and special tokens."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        # Both lookup tables are indexed by merge rank.
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self._special = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_token = re.compile(f"({special_pattern or '(?!)'})")
        id_to_token = {
            token_id: token
            for token, token_id in [*ids.items(), *self._special.items()]
        }
        # Unknown ids map to an extra empty token at the end.
        self._pieces = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text, processing each distinct chunk and word only once."""
        return _encode_list_elements(
            _split_into_chunks(texts),
            lambda chunks: _encode_list_elements(
                self._words(chunks), self._encode_words
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._pieces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._pieces.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, chunks: pa.StringArray) -> pa.ListArray:
        def split_slow_path(chunk: str) -> list[str]:
            parts = enumerate(self._special_token.split(chunk))
            return [
                word
                for i, part in parts
                for word in ([part] if i % 2 else _pretokenize(part))
            ]

        chunk_texts = chunks.to_numpy(zero_copy_only=False)
        use_fast_path = not self._special_token.search(
            joined := "".join(chunk_texts)
        ) and not _has_unassigned_characters(joined)
        return pa.array(
            list(
                map(
                    PRETOKENIZE_PATTERN.findall if use_fast_path else split_slow_path,
                    chunk_texts,
                )
            ),
            pa.list_(pa.binary()),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = _bytes_and_offsets(words)
        byte_ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self._special, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        groups = list(
            self._merge_short(byte_ids, offsets[:-1], np.where(is_special, 0, sizes))
        )
        for word_idx in np.flatnonzero(is_special | (sizes > SHORT_WORD_BYTES)):
            word_byte_ids = byte_ids[offsets[word_idx] : offsets[word_idx + 1]]
            ids = (
                [self._special[words[word_idx].as_py()]]
                if is_special[word_idx]
                else self._merge_long(word_byte_ids)
            )
            groups.append(([word_idx], np.array([ids], np.int32)))
        id_arrays = [
            pa.FixedSizeListArray.from_arrays(ids.ravel(), ids.shape[1]).cast(
                TOKEN_IDS_TYPE
            )
            for _, ids in groups
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([word_indices for word_indices, _ in groups]))
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each (left, right) token pair, or NO_MERGE if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def _merge_short(
        self, byte_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Apply vectorized merges to short words, yielding (word indices, token ids) grouped by token count.

        Each word has a contiguous row of tokens and a row of merge ranks for its adjacent pairs.
        Each iteration merges the lowest-ranked pair in every row and updates the two neighbouring
        ranks. All rows shrink by one token, and a word is added once the row width matches its size.
        """
        max_size = int(np.clip(sizes.max(initial=1), 1, SHORT_WORD_BYTES))
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_size + 2), np.int32)
        ranks = np.empty((0, max_size + 1), np.uint32)
        for size in range(max_size, 0, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_tokens = np.full((len(new_indices), size + 2), BOUNDARY_ID, np.int32)
            new_tokens[:, 1:-1] = byte_ids[starts[new_indices, None] + np.arange(size)]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == NO_MERGE
            yield word_indices[done], tokens[done, 1:-1]

            keep_mask = (np.arange(size + 2) != merge_pos[:, None]) & ~done[:, None]
            tokens = tokens[keep_mask].reshape(-1, size + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, size)
            word_indices = word_indices[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange(len(tokens))
            tokens[rows, merge_pos] = merged_ids = self._merged[min_ranks[~done]]
            ranks[rows, merge_pos - 1] = self._rank(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._rank(merged_ids, tokens[rows, merge_pos + 1])

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Merge a long word in the same order as :meth:`_merge_short`, using a heap to avoid quadratic time."""
        size, tokens = len(byte_ids), byte_ids.tolist()
        ranks = [*self._rank(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[pos], ranks[right] = (
                int(self._merged[rank]),
                BOUNDARY_ID,
                NO_MERGE,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair_key = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair_key)
                        if pair_key in self._pairs
                        else NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return [token for token in tokens if token != BOUNDARY_ID]


def load_tokenizer(spark: SparkSession, path: str) -> BytePairTokenizer:
    """Load a byte-level BPE tokenizer from a Hugging Face ``tokenizers`` JSON file.

    Truncation and padding are ignored. Other options that would change the token ids raise ``ValueError``.
    """
    config = json.loads(read_file(spark, path))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
    ]
    unsupported_options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported_options += [
        token.get(name)
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [" " in token["content"] for token in added_tokens]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")

    # The format stores printable Latin-1 bytes as is and maps the rest to code points from U+0100 up.
    non_printable = [
        value
        for value in range(256)
        if value <= 0x20 or 0x7F <= value <= 0xA0 or value == 0xAD
    ]
    unicode_to_byte = dict(enumerate(non_printable, 0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token.isascii() or token not in special_tokens
    }
    return BytePairTokenizer(
        ids,
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        special_tokens,
    )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their start offsets, ending with the total size."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )[0]
    offsets = np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def _split_into_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before each space that is not followed by whitespace. Words never span chunk boundaries."""
    data, offsets = _bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & ~MAY_START_SPACE[data[1:]]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(chunk_offsets, offsets), chunks)


def _encode_list_elements(
    lists: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each list element with its token ids, encoding each distinct element once."""
    elements = lists.flatten().dictionary_encode()
    ids = encode_distinct(elements.dictionary).take(elements.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _has_unassigned_characters(text: str) -> bool:
    return any(
        unicodedata.category(character) == "Cn"
        for character in set(MAYBE_UNASSIGNED.findall(text))
    )


def _pretokenize(text: str) -> list[str]:
    """Split text into words. BPE merges never cross word boundaries."""
    if not _has_unassigned_characters(text):
        return PRETOKENIZE_PATTERN.findall(text)
    # Whether recently added characters are letters depends on the Unicode version, so defer to the tokenizers library.
    words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in words]


def encode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and, if ``round_trip`` is set, ``decoded_text``.

    Null or empty text produces no tokens. Special tokens are never inserted, but any that appear
    in the text are mapped to their ids. No shuffle, truncation or padding is performed.
    """
    return_type = f"struct<token_ids: array<int>, n_tokens: bigint{', decoded_text: string' if round_trip else ''}>"
    encode_fn = partial(_encode_block, tokenizer=tokenizer, round_trip=round_trip)
    return with_struct_fields(
        docs, map_blocks(make_valid_utf8(text_or_empty(text)), encode_fn, return_type)
    )


def decode(
    df: DataFrame, tokenizer: BytePairTokenizer, ids: str = "token_ids"
) -> DataFrame:
    """Decode an array column of token ids into ``decoded_text``, keeping special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded_text",
        map_blocks(array_or_empty(col(ids)), tokenizer.decode, "string", BLOCK_IDS),
    )


def _encode_block(
    texts: pa.Array, tokenizer: BytePairTokenizer, round_trip: bool
) -> pa.StructArray:
    ids = tokenizer.encode(texts)
    fields = {"token_ids": ids, "n_tokens": pc.list_value_length(ids).cast(pa.int64())}
    if round_trip:
        fields["decoded_text"] = tokenizer.decode(ids)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
