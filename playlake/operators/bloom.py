"""Bloom filtering to identify, before the shuffle, rows that cannot match a set of join keys."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from playlake.functions.names import column

# The filter holds 32 KB to 16 MB of 64-bit words. Each key sets a few bits in a single word.
_FEWEST_WORDS, _MOST_WORDS = 2**12, 2**21
_KEYS_PER_WORD = _BITS_PER_KEY = 4
_VALUE_HASHED_TYPES = (
    IntegralType,
    DecimalType,
    DateType,
    TimestampType,
    TimestampNTZType,
    BinaryType,
)


def might_match(rows: DataFrame, keys: DataFrame) -> Column:
    """Return a never-null Bloom filter predicate that is true for all `rows` matching `keys` on every key column.

    The false positive rate is about 0.5% and increases once the filter reaches its maximum size. Unlike Spark's
    built-in runtime filters, the predicate can be negated. `keys` is read twice.
    """
    hash_cols = [
        column(name) for name in keys.columns if _is_hash_compatible(rows, keys, name)
    ]
    if not hash_cols:
        return lit(True)
    num_words = min(max(keys.count() // _KEYS_PER_WORD, _FEWEST_WORDS), _MOST_WORDS)
    key_hash = xxhash64(*hash_cols)
    one = lit(1).cast("long")
    word_index = (shiftrightunsigned(key_hash, 32) % num_words).cast("int")
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, shift) for shift in shifts),
    )

    non_null_keys = keys.filter(reduce(operator.and_, map(isnotnull, hash_cols)))
    nonzero_words = (
        non_null_keys.groupBy(word_index.alias("place"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_df = rows.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    )
    return get(bitset_df.scalar(), word_index).bitwiseAND(mask) == mask


def _is_hash_compatible(rows: DataFrame, keys: DataFrame, name: str) -> bool:
    """Check that equal values hash equally, which may not hold across types or with case-insensitive collations."""
    row_type, key_type = (
        df.select(column(name)).schema[0].dataType for df in (rows, keys)
    )
    return row_type == key_type and (
        isinstance(row_type, _VALUE_HASHED_TYPES) or row_type == StringType()
    )
