"""Star schema for section-level votes, with place, race and ballot number dimensions."""

from pyspark.sql import DataFrame, SparkSession

from ballotstar.functions.election import vote_count
from ballotstar.model import BALLOT_NUMBER, VOTE_COUNT, RACE_KEY, SECTION, STATE
from ballotstar.operators.dimensions import Dimension, Star
from ballotstar.plans.warehouse import store_star
from ballotstar.sources.store import Store
from ballotstar.sources.tables import VOTES

SECTION_STAR = Star(
    "fact_section_votes",
    [
        Dimension(
            "dim_place",
            [*SECTION, STATE, "nome_municipio"],
            "id_dim_place",
            key=SECTION,
        ),
        Dimension(
            "dim_race", [*RACE_KEY, "descricao_eleicao"], "id_dim_race", key=RACE_KEY
        ),
        Dimension("dim_ballot", [BALLOT_NUMBER], "id_dim_ballot"),
    ],
    measures=[VOTE_COUNT],
)


def section_vote_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the section vote star schema and return its facts, one per vote row."""
    votes = VOTES.read(spark, data_dir).withColumn(VOTE_COUNT, vote_count())
    snapshot = store_star(
        Store(spark, output_dir), SECTION_STAR, votes, keep_rows=False
    )
    return snapshot.read(SECTION_STAR.fact)
