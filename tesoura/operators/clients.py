"""One directory entry per client, although names, phones and e-mails of a person vary between sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoura.functions.contacts import cpf_digits, email_key, phone_digits
from tesoura.functions.text import repair_utf8, strip_ws
from tesoura.operators.links import linked_groups
from tesoura.sources.storage import checkpointed as materialize

CONTACTS = {"client_cpf": cpf_digits, "client_phone": phone_digits, "client_email": email_key}


def client_directory(sales: DataFrame) -> DataFrame:
    """Clients of raw sales, told apart by CPF, phone and e-mail.

    Sales that share one of them belong to one client, directly or through
    other sales; names link nothing, and sales without any contact are left
    out.  ``client_id`` is the smallest ``line_id`` of the client's sales, and
    ``client_name`` the name on the latest of them that has one.

    Sales are summed up per combination of contacts first, so that linking
    works on combinations, however many sales a client has.
    """
    name = repair_utf8(F.col("client_name"))
    named = F.when(strip_ws(name) != "", F.struct("service_date", "line_id", name.alias("name")))
    combined = materialize(
        sales.select("*", *[read(F.col(c)).alias(f"{c}_key") for c, read in CONTACTS.items()])
        .filter(F.coalesce(*[f"{c}_key" for c in CONTACTS]).isNotNull())
        .groupBy(*[f"{c}_key" for c in CONTACTS])
        .agg(
            F.min("line_id").alias("node"), F.max(named).alias("latest"), F.count(F.lit(1)).alias("lines"),
            F.min("service_date").alias("first_service"), F.max("service_date").alias("last_service"),
            F.sum("total_amount").alias("revenue"),
        )
    )

    def shared(contact: str) -> DataFrame:
        """Each combination with the first one that has the same contact."""
        held = combined.select(F.col(f"{contact}_key").alias("contact"), F.col("node").alias("a")).filter("contact is not null")
        return held.join(held.groupBy("contact").agg(F.min("a").alias("b")), "contact").select("a", "b")

    groups = linked_groups(reduce(DataFrame.unionByName, map(shared, CONTACTS)))
    return (
        combined.join(groups, "node", "left")
        .groupBy(F.coalesce("first", "node").alias("client_id"))
        .agg(
            F.max("latest")["name"].alias("client_name"), F.sum("lines").alias("lines"),
            F.min("first_service").alias("first_service"), F.max("last_service").alias("last_service"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
