"""Film lookups by name, for batches of calls and for SQL users."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import BINARY_COLLATION
from matinee.operators.changes import union_all
from matinee.operators.joins import skew_join, semi_join, with_size_stats
from matinee.operators.names import with_collation
from matinee.plans.films.costs import ANSWERED, NO_FILMS
from matinee.plans.requests import get_calls_by_type
from matinee.sources.warehouse import Warehouse

VIEW_PREFIX = "matinee_"

ACTOR_FILMS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION actor_films(wanted_actor STRING, wanted_genre STRING)
RETURNS TABLE (title STRING, cost BIGINT, studio_id BIGINT)
RETURN
    SELECT title, cost, studio_id
    FROM matinee_actor
    JOIN matinee_film_cast USING (actor_id)
    JOIN matinee_film USING (film_id)
    JOIN matinee_genre USING (genre_id)
    WHERE actor_name = wanted_actor AND genre_name = wanted_genre
"""

FILMS_IN_EVERY_GENRE = """
SELECT asked.genre_name, found.*
FROM (SELECT DISTINCT genre_name FROM matinee_genre WHERE genre_name IS NOT NULL) AS asked
JOIN LATERAL actor_films(:actor_name, asked.genre_name) AS found
"""

MEAN_COST_STATEMENT = f"""
SELECT
    sum(CAST(cost AS DECIMAL(38, 0))) DIV nullif(count(cost), 0) AS avg_cost,
    if(count(cost) = 0, {NO_FILMS}, {ANSWERED}) AS status
FROM matinee_film
WHERE studio_id IN (SELECT studio_id FROM matinee_studio WHERE studio_name = :studio_name)
  AND genre_id IN (SELECT genre_id FROM matinee_genre WHERE genre_name = :genre_name)
"""


class CostQuery(NamedTuple):
    """Bind parameters for the mean-cost statement."""

    genre_name: str
    studio_name: str


COST_QUERIES = (
    CostQuery("Drama", "Orvanthe Pictures"),
    CostQuery("Farce", "Kelduvar Films"),
    CostQuery("drama", "Orvanthe Pictures"),
    CostQuery("Drama", "Nobody's Films"),
)


def films_by_actor_genre(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Return the films matching each logged actor and genre lookup.

    Returns one row per cast row, without deduplication. Actors or genres that share a name are
    combined. Names are matched using ``collation``, and each requested spelling gets its own rows.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).table
    lookups = with_size_stats(
        get_calls_by_type(table("routine_call"), "actor_films")
        .drop("call_id")
        .distinct()
    )
    inputs = (lookups, table("actor"), table("genre"))
    lookups, actor, genre = (with_collation(df, collation) for df in inputs)
    # Match genres last, so an actor requested in many genres is joined to their films only once.
    requested_actors = with_size_stats(semi_join(actor, lookups, "actor_name"))
    roles = skew_join(table("film_cast"), requested_actors, "actor_id", "inner")
    films = skew_join(
        skew_join(roles, table("film"), "film_id", "inner"), genre, "genre_id", "inner"
    )
    requested_names = F.struct(
        *(F.col(name).cast("string").alias(name) for name in lookups.columns)
    )
    results = skew_join(
        films, lookups.withColumn("asked", requested_names), lookups.columns, "inner"
    )
    return results.select("asked.*", "title", "cost", "studio_id")


def register_views(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Register the current state of each table as the temporary view ``matinee_<table>``."""
    for name in tables:
        warehouse.table(name).createOrReplaceTempView(VIEW_PREFIX + name)


def register_actor_films(warehouse: Warehouse) -> None:
    """Register the table function ``actor_films(actor name, genre name)``, usable with LATERAL."""
    register_views(warehouse, ["actor", "film_cast", "film", "genre"])
    warehouse.spark.sql(ACTOR_FILMS_FUNCTION)


def sql_table_function(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    actor_name: str = "Tarvok Ulmenrith",
) -> DataFrame:
    """List an actor's films in every genre using the SQL table function ``actor_films``.

    The function stays registered in the session. Spark inlines it, so the per-genre calls
    execute as a single join.
    """
    register_actor_films(Warehouse(spark, data_dir, warehouse_dir))
    return spark.sql(FILMS_IN_EVERY_GENRE, args={"actor_name": actor_name})


def mean_cost(warehouse: Warehouse, *, genre_name: str, studio_name: str) -> DataFrame:
    """Return one row with ``avg_cost`` and ``status`` across all matching genres and studios.

    The names are passed to ``MEAN_COST_STATEMENT`` as bind parameters, never interpolated.
    """
    register_views(warehouse, ["film", "genre", "studio"])
    params = {"genre_name": genre_name, "studio_name": studio_name}
    return warehouse.spark.sql(MEAN_COST_STATEMENT, args=params)


def sql_parameterised(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    questions: Sequence[CostQuery] = COST_QUERIES,
) -> DataFrame:
    """Run the mean-cost SQL statement for a few genre and studio pairs, numbered by ``call_no``.

    For large batches use ``avg_cost_by_genre_studio``, which scans the film table once.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return union_all(
        mean_cost(warehouse, genre_name=genre, studio_name=studio).select(
            F.lit(call_no).alias("call_no"), "avg_cost", "status"
        )
        for call_no, (genre, studio) in enumerate(questions, start=1)
    )
