"""Hash-based sampling and digests that are deterministic across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from dwellflow.functions.codes import ENERGY_CLASSES

CITY_DEFAULT_CLASS_PERCENT = 75


def _hash_bucket_sql(num_buckets: int, salt: str, *key_cols: str) -> str:
    return f"pmod(xxhash64('{salt}', {', '.join(key_cols)}), {num_buckets})"


def _hash_to_energy_class(salt: str, *key_cols: str) -> Column:
    return expr(
        f"chr(ascii('A') + {_hash_bucket_sql(len(ENERGY_CLASSES), salt, *key_cols)})"
    )


def city_default_energy_class(scale: str, city_col: str) -> Column:
    """Return the city's default class on the given rating scale, uniformly distributed across cities."""
    return _hash_to_energy_class(f"{scale} of the city", city_col)


def sample_energy_class(scale: str, city_col: str, *key_cols: str) -> Column:
    """Assign the city's default class to about 75% of rows and a uniformly sampled class to the rest."""
    use_default = expr(
        f"{_hash_bucket_sql(100, f'{scale} follows the city', *key_cols)} < {CITY_DEFAULT_CLASS_PERCENT}"
    )
    return when(use_default, city_default_energy_class(scale, city_col)).otherwise(
        _hash_to_energy_class(f"{scale} of the row", *key_cols)
    )


def digest(*key_cols: str) -> str:
    """Build a SQL aggregate for an order-independent checksum of the rows, which must be unique on `key_cols`."""
    return f"hex(coalesce(bit_xor(xxhash64({', '.join(key_cols)})), 0))"
