"""Market views compared with plain Python over the same rows."""

import os

import numpy as np
import pytest
from casafeed.plans import queries as Q

SCHEMA = "listing_id string, listing_url string, process_dt date, address_zone string, room_qty int, listing_price string"


def test_rejects_are_written_and_complete(spark, sf01):
    rejects = Q.load_rejects(spark, sf01)
    stages = {r["stage"]: r["count"] for r in rejects.groupBy("stage").count().collect()}
    assert stages.get("index", 0) == Q.chosen_index_pages(spark, sf01).where("not ok").count()
    assert stages.get("required", 0) == Q.required_fields(spark, sf01).where("not kept").count()
    assert rejects.inputFiles()
