"""Noise schedules: how much noise each timestep adds, as a small dimension table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, product

SCHEDULE_TYPES = ("cosine", "linear")

# Keeps a schedule small enough to build in one task and broadcast.
MAX_TIMESTEPS = 100_000

# Upper bound on the cosine schedule's beta, which keeps the first denoising step finite.
MAX_BETA = 0.9999


@dataclass(frozen=True)
class NoiseSchedule:
    """A noise schedule, where `beta` is the variance added at step `t` and `alpha_bar` is the signal fraction left.

    'linear' spaces beta evenly over `beta_range` (Ho, Jain and Abbeel, 2020). 'cosine' defines
    alpha_bar as a squared cosine (Nichol and Dhariwal, 2021). Its alpha_bar lags beta by one step,
    so `t = 0` adds no noise, unless `aligned` makes it the cumulative product of `1 - beta`.
    """

    kind: str = "cosine"
    timesteps: int = 1000
    beta_range: tuple[float, float] = (1e-4, 1e-2)
    cosine_offset: float = 0.008
    aligned: bool = False

    def __post_init__(self) -> None:
        if self.kind not in SCHEDULE_TYPES:
            raise ValueError(
                f"Unknown schedule {self.kind!r}; choose one of {', '.join(SCHEDULE_TYPES)}"
            )
        if not 2 <= self.timesteps <= MAX_TIMESTEPS:
            raise ValueError(f"A schedule has from 2 to {MAX_TIMESTEPS} timesteps")

    def _squared_cosine(self, t: str) -> str:
        offset = self.cosine_offset
        return f"pow(cos((({t}) / {self.timesteps}D + {offset}D) / {1 + offset}D * pi() / 2), 2)"

    def table(self, spark: SparkSession) -> DataFrame:
        """Return `t`, `beta`, `alpha_bar`, `sqrt_alpha_bar` and `sqrt_one_minus_alpha_bar` for every timestep."""
        steps = spark.range(0, self.timesteps, 1, 1).toDF("t")
        if self.kind == "linear":
            beta_start, beta_end = self.beta_range
            beta = f"{beta_start}D + ({beta_end}D - {beta_start}D) * t / {self.timesteps - 1}"
        else:
            ratio = f"{self._squared_cosine('t + 1')} / {self._squared_cosine('t')}"
            beta = f"least(greatest(1 - {ratio}, 0), {MAX_BETA}D)"
        if self.kind == "linear" or self.aligned:
            alpha_bar = product(expr("1 - beta")).over(Window.orderBy("t"))
        else:
            alpha_bar = expr(
                f"{self._squared_cosine('t')} / {self._squared_cosine('0')}"
            )
        return (
            steps.withColumn("beta", expr(beta))
            .withColumn("alpha_bar", alpha_bar)
            .selectExpr(
                "*",
                "sqrt(alpha_bar) AS sqrt_alpha_bar",
                "sqrt(1 - alpha_bar) AS sqrt_one_minus_alpha_bar",
            )
        )

    @lru_cache(maxsize=8)
    def arrays(self, spark: SparkSession) -> dict[str, np.ndarray]:
        """Return the schedule's columns as arrays indexed by `t`, for tasks that look up many timesteps."""
        table = self.table(spark).toArrow().sort_by("t")
        return {name: table[name].to_numpy() for name in table.column_names}

    def covers(self, t: str = "t") -> Column:
        """Return whether the timestep is within this schedule's range. The result is never null."""
        return expr(f"{t} IS NOT NULL AND {t} BETWEEN 0 AND {self.timesteps - 1}")

    def attach(self, examples: DataFrame) -> DataFrame:
        """Left-join the schedule's coefficients on `t`. They are null for timesteps outside the schedule."""
        return examples.join(broadcast(self.table(examples.sparkSession)), "t", "left")

    def usage(self, examples: DataFrame) -> DataFrame:
        """Return the schedule table with the number of `examples` at each timestep."""
        counts = (
            examples.filter(self.covers())
            .groupBy("t")
            .agg(expr("count(*) AS examples"))
        )
        joined = self.table(examples.sparkSession).join(broadcast(counts), "t", "left")
        return joined.withColumn("examples", expr("coalesce(examples, 0)"))


COSINE = NoiseSchedule("cosine")
LINEAR = NoiseSchedule("linear")
