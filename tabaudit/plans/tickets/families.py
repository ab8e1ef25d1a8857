"""Ticket families: connected components of tickets linked by shared ticket sets across sales and reissues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif

from tabaudit.functions.aggregates import count_rows
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.identifiers import normalize_id
from tabaudit.operators.components import connected_components
from tabaudit.operators.joins import join_lookup, merge_aggregates
from tabaudit.plans.catalog import query
from tabaudit.plans.tickets.model import PERSONAL_DATA_DIR, PLACEHOLDER_KEY, TicketData
from tabaudit.sources.sinks import write_table
from tabaudit.workspace import materialize, new_run_folder


def _non_placeholder_key(column: str) -> Column:
    return nullif(normalize_id(column), lit(PLACEHOLDER_KEY))


def find_families(records: DataFrame) -> DataFrame:
    """Return one row per ticket with its family's minimum ticket key, ticket count and set count.

    Only tickets that belong to multiple sets can connect them, so connected components are computed on the
    much smaller graph of sets linked by those tickets.
    """
    memberships = materialize(
        records.select(
            *alias_columns(
                ticket_key=_non_placeholder_key("tkt_num"),
                set_key=_non_placeholder_key("tkt_set_num"),
            )
        ).distinct()
    ).where("ticket_key IS NOT NULL")
    tickets = materialize(
        memberships.groupBy("ticket_key").agg(
            *alias_columns(node=F.min("set_key"), sets=count("set_key"))
        )
    )
    edges = join_lookup(
        memberships.where("set_key IS NOT NULL"),
        tickets.where("sets > 1"),
        ["ticket_key"],
        "inner",
    )
    components = connected_components(edges, "set_key", "node")

    ticket_components = join_lookup(
        tickets.where("sets > 0"), components, ["node"]
    ).selectExpr("ticket_key", "ifnull(component, node) AS component")
    component_stats = [
        ticket_components.groupBy("component").agg(
            *alias_columns(family_key=F.min("ticket_key"), family_tickets=count_rows())
        ),
        components.groupBy("component").agg((count_rows() + 1).alias("family_sets")),
    ]
    families = merge_aggregates(component_stats, ["component"]).fillna(1, "family_sets")
    tickets_without_set = tickets.where("sets = 0").selectExpr(
        "ticket_key",
        "ticket_key AS family_key",
        "1L AS family_tickets",
        "0L AS family_sets",
    )
    return (
        join_lookup(ticket_components, families, ["component"])
        .drop("component")
        .unionByName(tickets_without_set)
    )


def write_families(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the families to the personal data directory, since they contain ticket numbers."""
    return write_table(
        find_families(records), f"{out_dir}/{PERSONAL_DATA_DIR}/families.parquet"
    )


@query
def ticket_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets linked by sales and reissues into families.

    One row per ticket, with its family identified by the minimum ticket key. The result is stored as personal data.
    """
    return write_families(
        TicketData.load(spark, data_dir).records(),
        new_run_folder(spark, "ticket_families"),
    )
