"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame

from simrec.errors import SchemaError

SCHEMAS = {
    "device_log": {
        "imei": "string",
        "pak_id": "string",
        "oper_event": "int",
        "oper_time": "string",
        "stat_date": "bigint",
    },
    "app_catalog": {
        "pak_id": "string",
        "app_name": "string",
        "app_category_id": "int",
        "stat_date": "bigint",
    },
    "store_log": {
        "umid": "string",
        "event_tm": "string",
        "event_name": "string",
        "app_name": "string",
        "imei": "string",
        "misc_map": "map<string,string>",
        "stat_date": "bigint",
    },
    "store_apps": {
        "fid": "string",
        "fname": "string",
        "fcategoryid": "int",
        "stat_date": "bigint",
    },
    "package_map": {
        "appid": "string",
        "packageid": "bigint",
        "fstatus": "int",
        "stat_date": "bigint",
    },
    "app_descriptions": {"doc_id": "bigint", "pak_id": "string", "pos_text": "string"},
    "package_vectors": {"pak_id": "string", "vector": "array<float>"},
    "word_vectors": {"word": "string", "vector": "array<float>"},
}

# Dimension of the vectors in package_vectors and word_vectors.
IMPORTED_VECTOR_SIZE = 32

# Source types that can be cast to the declared type without changing sort order. Spark infers
# ``int`` for day partition directories.
_CASTABLE_TYPES = {
    "stat_date": ("int",),
    "oper_time": ("timestamp", "timestamp_ntz"),
    "event_tm": ("timestamp", "timestamp_ntz"),
}


def enforce_schema(df: DataFrame, table: str, *, exact: bool = False) -> DataFrame:
    """Cast ``df`` to the schema of ``table``, raising on missing columns or incompatible types.

    Extra columns are dropped, or rejected if ``exact`` is set.
    """
    expected_dtypes = SCHEMAS[table]
    actual_dtypes = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_dtypes.get(name, 'missing')}"
        for name, dtype in expected_dtypes.items()
        if actual_dtypes.get(name) not in (dtype, *_CASTABLE_TYPES.get(name, ()))
    ]
    if exact:
        errors += [
            f"{name} is not declared"
            for name in actual_dtypes
            if name not in expected_dtypes
        ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) {name}" for name, dtype in expected_dtypes.items())
    )
