"""Time encodings: sinusoidal diffusion timesteps for the model and UTC dates for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from impasto.kernels.denoiser import encoding_frequencies


def sinusoidal(t: str, dim: int) -> Column:
    """Encode `t` as `dim` doubles: sines at decreasing frequencies, then cosines. Return null if `t` is null.

    If `dim` is odd, the last cosine is omitted.
    """
    if dim < 1:
        raise ValueError("An encoding needs a positive width")
    frequencies = [
        f"{frequency!r}D" for frequency in encoding_frequencies(dim).tolist()
    ]
    trig_exprs = [
        f"transform(array({', '.join(literals)}), frequency -> {trig_fn}({t} * frequency))"
        for trig_fn, literals in (
            ("sin", frequencies),
            ("cos", frequencies[: dim // 2]),
        )
        if literals
    ]
    return expr(f"IF({t} IS NULL, NULL, concat({', '.join(trig_exprs)}))")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
