"""BPE encoding by tree concatenation, and decoding.

A long text is recursively split at its midpoint, ignoring token boundaries, into short leaves.
These are distributed across the cluster and encoded in parallel. Adjacent results are then merged
bottom-up: the tokens around each boundary are re-encoded in a window that doubles until both ends
match the existing tokens. The result is identical to encoding the whole text at once.

Ids are packed into a binary value of little-endian unsigned 32-bit integers; see `unpack_ids`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from cancelmart.llm.batches import iter_decoded_slices, flat_bytes, iter_text_slices
from cancelmart.llm.codec import ID_TYPE, Codec, get_codec, broadcast_tokenizer
from cancelmart.llm.frames import digest, pack_rows, text_or_empty, unpack_rows
from cancelmart.operators.joins import join_on

LEAF_BYTES = 32 << 10

_ENCODED_SCHEMA = "ids binary, decoded string"


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Add the packed token `ids` of each full text and the token count, `n_tokens`.

    `tokenizer_path` is the JSON file of a byte-level BPE. No special tokens are added, but those
    that appear literally in a text are encoded. A null or empty text has no ids. Texts larger than
    `leaf_bytes` are deduplicated and encoded by tree concatenation; the others are not shuffled.

    `and_decode` also adds the `decoded` column, without a second Python worker in every task.

    Texts may have any length. Duplicate rows and null ids are preserved, empty input gives empty
    output, and input columns that share a name with an output column are overwritten.
    """
    if leaf_bytes < 4:
        raise ValueError("a leaf must have room for one character of four bytes")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    packed_docs = pack_rows(docs, text=text_or_empty())
    text = col("text")
    is_long = octet_length(text) > leaf_bytes

    short_encoded = packed_docs.filter(~is_long).select(
        "row", _encode_column(text, tokenizer_bc, and_decode).alias("coded")
    )
    long_docs = packed_docs.filter(is_long).withColumn("digest", digest(text))
    long_encoded = (
        long_docs.select(
            "digest",
            posexplode(_split_into_leaves(text, leaf_bytes)).alias("place", "text"),
        )
        .distinct()
        .withColumn("ids", _encode_column(text, tokenizer_bc, and_decode=False)["ids"])
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("place", "ids"))).alias("leaves"))
        .select(
            "digest",
            _merge_encoded_leaves(col("leaves.ids"), tokenizer_bc, and_decode).alias(
                "coded"
            ),
        )
    )
    return unpack_rows(
        short_encoded.unionByName(
            join_on(long_docs, long_encoded, ["digest"]).select("row", "coded")
        ),
        ids=col("coded.ids"),
        n_tokens=(octet_length("coded.ids") / ID_TYPE.itemsize).cast("bigint"),
        **({"decoded": col("coded.decoded")} if and_decode else {}),
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode the packed `ids`, including special tokens, into a `decoded` text column.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in iter_text_slices(batches):
            yield get_codec(tokenizer_bc).decode(packed_ids)

    return df.withColumn("decoded", decode_ids("ids"))


def unpack_ids(ids: Column) -> Column:
    """Convert packed ids to an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data, offsets in map(flat_bytes, iter_text_slices(batches)):
            token_offsets = (offsets // ID_TYPE.itemsize).astype(np.int32)
            yield pa.ListArray.from_arrays(token_offsets, data.view("<i4"))

    return unpack(ids)


def _build_encoded_struct(
    codec: Codec, packed_ids: pa.Array, and_decode: bool
) -> pa.StructArray:
    decoded = (
        codec.decode(packed_ids)
        if and_decode
        else pa.nulls(len(packed_ids), pa.string())
    )
    return pa.StructArray.from_arrays(
        [packed_ids.cast(pa.binary()), decoded], ["ids", "decoded"]
    )


def _encode_column(text: Column, tokenizer_bc: Broadcast, and_decode: bool) -> Column:
    @arrow_udf(_ENCODED_SCHEMA)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            codec = get_codec(tokenizer_bc)
            yield _build_encoded_struct(codec, codec.encode(texts), and_decode)

    return encode_texts(text)


def _split_into_leaves(text: Column, leaf_bytes: int) -> Column:
    @arrow_udf("array<string>")
    def bisect_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_decoded_slices(batches):
            yield pa.array(
                [_bisect_text(text, leaf_bytes) for text in texts],
                pa.list_(pa.string()),
            )

    return bisect_texts(text)


def _bisect_text(text: str, leaf_bytes: int) -> list[str]:
    if len(text) <= leaf_bytes and len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_bytes) + _bisect_text(
        text[middle:], leaf_bytes
    )


def _merge_encoded_leaves(
    leaves: Column, tokenizer_bc: Broadcast, and_decode: bool
) -> Column:
    @arrow_udf(_ENCODED_SCHEMA)
    def concatenate_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for doc_leaves in batch:
                codec = get_codec(tokenizer_bc)
                ids = _concatenate_recursively(
                    codec, [np.frombuffer(leaf, ID_TYPE) for leaf in doc_leaves.as_py()]
                )
                yield _build_encoded_struct(
                    codec, pa.array([ids.tobytes()]), and_decode
                )

    return concatenate_leaves(leaves)


def _concatenate_recursively(codec: Codec, leaves: list[np.ndarray]) -> np.ndarray:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return concatenate(
        codec,
        _concatenate_recursively(codec, leaves[:middle]),
        _concatenate_recursively(codec, leaves[middle:]),
    )


def concatenate(codec: Codec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the token ids of two concatenated texts, given the ids of each.

    A token sequence is a valid BPE encoding if every adjacent pair is, so two encodings can be
    spliced at any shared token. The overlap must be long enough to contain a token unaffected by
    both the text boundary and the window edge; a token is at least one byte.
    """
    overlap = 2 * codec.context_bytes
    radius = 2 * overlap
    while True:
        start = _find_character_boundary(
            codec, left, max(len(left) - radius, 0), step=-1
        )
        end = _find_character_boundary(codec, right, min(radius, len(right)), step=1)
        tail, head = left[start:], right[:end]
        window = codec.encode_one(codec.spell(tail) + codec.spell(head))
        left_matches = start == 0 or np.array_equal(window[:overlap], tail[:overlap])
        right_matches = end == len(right) or np.array_equal(
            window[-overlap:], head[-overlap:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        radius *= 2


def _find_character_boundary(
    codec: Codec, ids: np.ndarray, index: int, step: int
) -> int:
    """Move `index` by `step` until its token does not start with a UTF-8 continuation byte."""
    while (
        0 < index < len(ids) and codec.spell(ids[index : index + 1])[0] & 0xC0 == 0x80
    ):
        index += step
    return index
