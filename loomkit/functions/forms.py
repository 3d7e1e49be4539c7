"""Decoding of URL-encoded form payloads (``key=value&...``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.strings import count_matches

REPLACEMENT = "�"


def strict_url_decode(raw: Column) -> Column:
    """Decode ``+`` as a space and ``%XX`` as UTF-8 bytes.

    NULL when an escape is malformed or the bytes are not valid UTF-8.  The
    JVM decoder substitutes U+FFFD for invalid bytes, so a replacement
    character that the raw text did not itself encode marks invalid input."""
    decoded = F.try_url_decode(raw)
    produced = count_matches(decoded, REPLACEMENT)
    encoded = count_matches(raw, "(?i)%EF%BF%BD") + count_matches(raw, REPLACEMENT)
    plain = ~raw.contains("%") & ~raw.contains("+")
    return (F.when(plain, raw)
            .when(raw.rlike("%(?![0-9A-Fa-f]{2})"), F.lit(None))
            .when(~decoded.contains(REPLACEMENT), decoded)
            .when(produced == encoded, decoded))


def form_pairs(payload: Column) -> Column:
    """The payload as an array of ``(key, raw value)`` structs in order, keys
    already decoded.  A pair splits at its first '='; a pair without '=' has
    the value ''."""
    def one(pair: Column) -> Column:
        eq = F.instr(pair, "=")
        key = F.when(eq > 0, F.substring_index(pair, "=", 1)).otherwise(pair)
        value = F.when(eq > 0, pair.substr(eq + 1, F.length(pair))).otherwise(F.lit(""))
        return F.struct(strict_url_decode(key).alias("key"), value.alias("raw"))

    return F.transform(F.split(payload, "&", -1), one)


def last_raw_value(pairs: Column, key: str) -> Column:
    """The raw (still encoded) value of the last pair named ``key``; NULL
    when absent."""
    hits = F.filter(pairs, lambda p: p["key"] == F.lit(key))
    return F.when(F.size(hits) > 0, F.try_element_at(hits, F.lit(-1))["raw"])


def decode_form(df: DataFrame, payload_col: str, keys: Sequence[str],
                names: dict[str, str] | None = None) -> DataFrame:
    """Add one column per key of the URL-encoded ``payload_col`` (renamed by
    ``names`` where given): the decoded value of the key's last pair.

    Three projections keep every step evaluated once per row: the pairs are
    split and their keys decoded, the raw value of each wanted key is
    picked, and only those values are decoded."""
    names = names or {}
    with_pairs = df.withColumn("_pairs", form_pairs(F.col(payload_col)))
    raw = with_pairs.withColumns({f"_raw_{i}": last_raw_value(F.col("_pairs"), k)
                                  for i, k in enumerate(keys)}).drop("_pairs")
    decoded = raw.withColumns({names.get(k, k): strict_url_decode(F.col(f"_raw_{i}"))
                               for i, k in enumerate(keys)})
    return decoded.drop(*[f"_raw_{i}" for i in range(len(keys))])
