import json
import os

import pytest
from meterline.sources.rest import read_collections


def test_rest_source_reads_one_row_per_element(spark, scratch):
    api = os.path.join(scratch, "api")
    os.makedirs(api)
    # Made-up collections for the test.
    with open(os.path.join(api, "rockets"), "w") as f:
        json.dump([{"id": "r1"}, {"id": "r2", "height": {"meters": 1.5}}], f)
    with open(os.path.join(api, "crew"), "w") as f:
        json.dump([], f)
    rows = read_collections(spark, "file://" + api, ["rockets", "crew"]).collect()
    assert sorted((r.collection, r.position, json.loads(r.item)["id"]) for r in rows) == [
        ("rockets", 0, "r1"), ("rockets", 1, "r2")]
    with open(os.path.join(api, "launches"), "w") as f:
        json.dump({"not": "an array"}, f)
    with pytest.raises(Exception, match="expected a JSON array"):
        read_collections(spark, "file://" + api, ["launches"]).collect()
