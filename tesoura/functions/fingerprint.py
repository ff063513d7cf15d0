"""Deduplication key of a sales report line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoura.functions.text import blank_if_null, strip_ws


def sales_fingerprint(
    service_date: Column,
    order_code: Column,
    service_name: Column,
    professional_name: Column,
    client_name: Column,
    total_amount: Column,
    payment_method: Column,
) -> Column:
    """Lower-case hex SHA-256 over seven report fields joined by '|'.

    Date and total are taken byte for byte; the order code is stripped; the
    service, professional, client and payment texts are stripped and
    upper-cased.  NULL counts as ''.  Taken on the source text, before any
    typing or repair, so '80' and '80.00' are different sales.
    """

    def key(c: Column) -> Column:
        return F.upper(strip_ws(blank_if_null(c)))

    parts = [
        blank_if_null(service_date),
        strip_ws(blank_if_null(order_code)),
        key(service_name),
        key(professional_name),
        key(client_name),
        blank_if_null(total_amount),
        key(payment_method),
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)
