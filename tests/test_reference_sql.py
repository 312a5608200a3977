"""Every job with reference SQL returns exactly what the SQL states, on two table sets."""

import importlib
import os

import pytest

from compare import assert_same
from parcelmart.plans.reference_sql import reference_sql, reference_sql_names

MODULES = [
    "parcelmart.plans.logistics",
    "parcelmart.plans.ledger",
    "parcelmart.plans.corporate",
    "parcelmart.plans.journeys",
    "parcelmart.plans.network",
    "parcelmart.plans.sla_changes",
    "parcelmart.plans.pieces",
    "parcelmart.plans.contacts",
    "parcelmart.plans.reports",
    "parcelmart.plans.tracking",
    "parcelmart.plans.retrieval",
    "parcelmart.plans.passage_search",
    "parcelmart.streaming.ledger",
    "parcelmart.streaming.pieces",
]


def job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, table_set):
    root = os.path.join(data_root, table_set)
    assert_same(job(name)(spark, root), reference_sql(name), root)
