"""A candidacy star schema with contact and party dimensions that support late-arriving members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.model import PARTY, RACE_BALLOT_KEY, TAXPAYER_ID, YEAR
from ballotstar.operators.dimensions import Dimension, Star, join_dimension_attributes
from ballotstar.operators.joins import join_on
from ballotstar.plans.warehouse import merge_into_star, store_star
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import CANDIDATES

CONTACTS = Dimension("dim_contact", [TAXPAYER_ID, "email_candidato"], "id_dim_contact")
PARTIES = Dimension("dim_party", [PARTY, "sigla_partido"], "id_dim_party")
CONTACT_STAR = Star("fact_contacts", [CONTACTS, PARTIES], measures=RACE_BALLOT_KEY)


def report_late_contacts(
    before: Snapshot, after: Snapshot, is_existing_fact: Column
) -> DataFrame:
    """Return the facts ``after`` a merge, flagging existing ones that gained a contact ``late``."""
    new_contacts_df = join_on(
        after.read(CONTACTS.name), before.read(CONTACTS.name), CONTACTS.key, "anti"
    )
    facts_df = after.read(CONTACT_STAR.fact)
    facts_df = join_dimension_attributes(
        facts_df,
        new_contacts_df.withColumn("is_new", F.lit(True)),
        CONTACTS,
        ["is_new"],
    )
    is_late = (is_existing_fact & F.col("is_new")).eqNullSafe(True).alias("late")
    return facts_df.select(
        *RACE_BALLOT_KEY, CONTACTS.foreign_key, PARTIES.foreign_key, is_late
    )


def star_rekey_late_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = "2008",
) -> DataFrame:
    """Load candidacies before ``year``, merge in the rest, and flag facts that gained a contact."""
    candidates_df = CANDIDATES.read(spark, data_dir)
    store = Store(spark, output_dir)
    is_before_cutoff = (F.col(YEAR) < year).eqNullSafe(True)
    before = store_star(store, CONTACT_STAR, candidates_df.filter(is_before_cutoff))
    after = merge_into_star(
        store,
        CONTACT_STAR,
        candidates_df.filter(~is_before_cutoff),
        replacing=~is_before_cutoff,
    )
    return report_late_contacts(before, after, is_before_cutoff)
