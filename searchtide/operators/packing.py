"""Pack multiple short string columns into one to reduce shuffle size.

Every string in a shuffled row adds eight bytes plus padding, which compression only partly
recovers. For short strings this overhead is as large as the data itself.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

_SEPARATOR, _NULL = "'`'", "'~'"
# With fewer string columns than this, the savings do not cover the cost of unpacking.
_MIN_STRING_COLUMNS = 5


def shuffle_packed(
    df: DataFrame,
    shuffle: Callable[[DataFrame], DataFrame],
    passthrough_columns: Collection[str],
) -> DataFrame:
    """Pack all string columns except `passthrough_columns`, apply `shuffle`, then unpack them.

    Rows whose strings would not round-trip through packing are shuffled unpacked.
    """
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in passthrough_columns
    ]
    if len(string_columns) < _MIN_STRING_COLUMNS:
        return shuffle(df)
    is_packable = f"is_valid_utf8(_all) AND NOT (contains(_all, {_SEPARATOR}) OR contains(_all, {_NULL}))"
    encoded_values = ", ".join(f"coalesce({name}, {_NULL})" for name in string_columns)
    concatenated = df.selectExpr(
        "*", f"concat_ws(' ', {', '.join(string_columns)}) AS _all"
    )
    packed = concatenated.selectExpr("*", f"{is_packable} AS _packs").selectExpr(
        *(name for name in df.columns if name not in string_columns),
        f"if(_packs, concat_ws({_SEPARATOR}, {encoded_values}), '') AS _packed",
        f"if(_packs, NULL, struct({', '.join(string_columns)})) AS _plain",
    )
    unpack_exprs = {
        name: f"if(_plain IS NULL, nullif(get(_parts, {index}), {_NULL}), _plain.{name}) AS {name}"
        for index, name in enumerate(string_columns)
    }
    shuffled = shuffle(packed).selectExpr(
        "*", f"split(_packed, {_SEPARATOR}) AS _parts"
    )
    return shuffled.selectExpr(*(unpack_exprs.get(name, name) for name in df.columns))
