"""Standard base-32 geohash as column arithmetic.

Each axis is bisected (20 times per axis for 8 characters); a value on a
midpoint goes to the upper half.  Every midpoint is a dyadic fraction of the
axis range, so the cell of a value v is the integer j with
lo + j*w <= v < lo + (j+1)*w, w = range / 2^bits, clamped at the top edge.
The index is estimated with a floor and corrected against the exact cell
bounds, so rounding in the estimate never moves a point across a bound.

The work is split over a few projections so that each intermediate value is
computed once per row.  The finished cell is emitted by a one-element
``explode``: Catalyst does not push predicates on a generator's output below
it, so a later filter or an inferred join filter on the cell cannot inline
the whole computation back into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import parse_double

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _estimate(v: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    width = (hi - lo) / n
    est = F.floor((v - F.lit(lo)) / F.lit(width)).cast("long")
    return F.least(F.greatest(est, F.lit(0)), F.lit(n - 1))


def _correct(v: Column, est: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    width = (hi - lo) / n
    lower = F.lit(lo) + est.cast("double") * F.lit(width)
    upper = F.lit(lo) + (est + 1).cast("double") * F.lit(width)
    return (
        F.when(est > F.lit(0), F.when(v < lower, est - 1).otherwise(est)).otherwise(est)
        + F.when((est < F.lit(n - 1)) & (v >= upper), F.lit(1)).otherwise(F.lit(0))
    )


def with_geohash(
    df: DataFrame, lon: Column, lat: Column, out: str = "geohash", precision: int = 8
) -> DataFrame:
    """Add column ``out``: the geohash of numeric (lon, lat), null when out of range.

    ``lon`` and ``lat`` are double columns; null, NaN or values outside
    -180..180 / -90..90 give null.  Longitude takes the first bit and, when the
    bit count is odd, the extra one.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    tmp = [f"__gh_{out}_{k}" for k in ("lon", "lat", "elon", "elat", "ilon", "ilat", "code")]
    v_lon, v_lat, e_lon, e_lat, i_lon, i_lat, code = tmp
    step = df.withColumns({v_lon: lon, v_lat: lat})
    in_range = F.col(v_lon).between(-180.0, 180.0) & F.col(v_lat).between(-90.0, 90.0)
    step = step.withColumns({
        v_lon: F.when(in_range, F.col(v_lon)),
        v_lat: F.when(in_range, F.col(v_lat)),
    })
    step = step.withColumns({
        e_lon: _estimate(F.col(v_lon), -180.0, 180.0, lon_bits),
        e_lat: _estimate(F.col(v_lat), -90.0, 90.0, lat_bits),
    })
    step = step.withColumns({
        i_lon: _correct(F.col(v_lon), F.col(e_lon), -180.0, 180.0, lon_bits),
        i_lat: _correct(F.col(v_lat), F.col(e_lat), -90.0, 90.0, lat_bits),
    })
    # Interleave: walking from the most significant code bit, bits alternate
    # longitude, latitude, longitude, ... starting with longitude.
    terms = []
    lon_k, lat_k = lon_bits - 1, lat_bits - 1
    for pos in range(total - 1, -1, -1):
        if (total - 1 - pos) % 2 == 0:
            src, k = i_lon, lon_k
            lon_k -= 1
        else:
            src, k = i_lat, lat_k
            lat_k -= 1
        terms.append(F.shiftleft(F.shiftright(F.col(src), k).bitwiseAND(F.lit(1)), pos))
    interleaved = terms[0]
    for t in terms[1:]:
        interleaved = interleaved.bitwiseOR(t)
    step = step.withColumn(code, interleaved)
    chars = [
        F.substring(
            F.lit(BASE32),
            (F.shiftright(F.col(code), total - 5 * (k + 1)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            1,
        )
        for k in range(precision)
    ]
    known = F.col(v_lon).isNotNull() & F.col(v_lat).isNotNull()
    cell = F.explode(F.array(F.when(known, F.concat(*chars)))).alias(out)
    return step.select(*[F.col(c) for c in df.columns if c != out], cell)


def readable_coordinate(col: Column | str) -> Column:
    """A logged coordinate text as a double, or null when it is not a number."""
    return parse_double(col)
