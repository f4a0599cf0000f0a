"""Executor-side byte-level BPE tokenizer. Ids are little-endian unsigned 32-bit integers."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cancelmart.llm.batches import split_at_offsets, flat_bytes

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 4096


def get_default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level vocabulary in TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Its size scales with the vocabulary."""
    definition = Path(path or get_default_tokenizer_path()).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    return spark.sparkContext.broadcast({"definition": definition})


def get_codec(tokenizer_bc: Broadcast) -> "Codec":
    """Return the worker's codec, cached in the broadcast value for reuse across tasks."""
    if "codec" not in tokenizer_bc.value:
        tokenizer_bc.value["codec"] = Codec(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["codec"]


class Codec:
    """Encodes and decodes exactly as the `tokenizers` library does, without truncation or padding.

    Texts are split at guaranteed pre-tokenizer boundaries, and only pieces missing from the
    worker's cache are passed to the library. Words repeat, so most pieces are cache hits.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _spellings(self._tokenizer)
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # A split affects pre-tokenization of at most four characters, or one added token, per side.
        self.context_bytes = 16 + max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode each text as packed token ids."""
        data, offsets = flat_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = split_at_offsets(data, split_points).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return split_at_offsets(ids, id_offsets[np.searchsorted(split_points, offsets)])

    def decode(self, packed_ids: pa.LargeBinaryArray) -> pa.StringArray:
        """Decode each packed id sequence to text, replacing invalid UTF-8 with U+FFFD."""
        byte_strings = (
            self.spell(np.frombuffer(ids, ID_TYPE)) for ids in packed_ids.to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def encode_one(self, text: bytes) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.frombuffer(self._encode_each([text])[0].as_py(), ID_TYPE)

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, skipping out-of-vocabulary ids."""
        clipped_ids = np.minimum(ids, len(self._spellings) - 1)
        return flat_bytes(self._spellings.take(clipped_ids))[0].tobytes()

    def _look_up(self, distinct_pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed ids of each piece, encoding and caching any cache misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        if self._pieces.nbytes + self._piece_ids.nbytes > _CACHE_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._piece_ids = self._pieces[:half], self._piece_ids[:half]
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hit_slots = np.flatnonzero(input_indices >= 0)
        cache_slots = np.full(len(distinct_pieces), -1)
        cache_slots[input_indices[hit_slots]] = hit_slots
        new_pieces = distinct_pieces.filter(cache_slots < 0)
        cache_slots[cache_slots < 0] = len(self._pieces) + np.arange(len(new_pieces))
        new_ids = [
            self._encode_each(new_pieces[start : start + _PIECES_PER_CALL].to_pylist())
            for start in range(0, len(new_pieces), _PIECES_PER_CALL)
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._piece_ids = pa.concat_arrays([self._piece_ids, *new_ids])
        return self._piece_ids.take(cache_slots)

    def _encode_each(self, pieces: list[bytes]) -> pa.LargeBinaryArray:
        texts = [piece.decode(errors="replace") for piece in pieces]
        ids, offsets = [], [0]
        for encoding in self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
            offsets.append(len(ids))
        return split_at_offsets(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking token boundaries safe in any context.

    These occur before a space or line feed that follows a non-whitespace character, and before
    a comma or period that follows a lowercase ASCII letter.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    prev2_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # The second-to-last byte of every non-ASCII whitespace character is one of these four.
    maybe_whitespace = (
        (prev2_byte == 0x80)
        | (prev2_byte == 0x81)
        | (prev2_byte == 0x9A)
        | (prev2_byte == 0xC2)
    )
    after_non_whitespace = (prev_byte > 0x20) & ((prev_byte < 0x80) | ~maybe_whitespace)
    after_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_split_point[2:-1] = after_non_whitespace & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_split_point[2:-1] |= after_lowercase & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    return is_split_point


def _check_supported(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n,.")
        for token in definition.get("added_tokens", [])
    )
    if not (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, ["dropout", "end_of_word_suffix", "ignore_merges"]))
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_supported
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or prefix space is supported"
        )


def _spellings(tokenizer: Tokenizer) -> pa.LargeBinaryArray:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    # Byte-level vocabularies map these bytes to themselves and the rest to U+0100 onwards.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
    )
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        id_to_bytes[token_id] = token.content.encode()
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
