"""The command line: load a trip file into a star, then print an analysis of it (invented trips)."""

import os
import tempfile

from tripstar.__main__ import main
from tripstar.plans.analytics import region_counts
from tripstar.sources.warehouse import Warehouse


def test_load_file_then_show(spark, capsys):
    folder = tempfile.mkdtemp(prefix="tripstar-cli-")
    path = os.path.join(folder, "5_1.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("region,origin_coord,destination_coord,datetime,datasource\n"
                 "Alpha,POINT (1 1),POINT (2 2),2018-05-01 08:00:00,src_a\n"
                 "Beta,POINT (2 2),POINT (3 3),2018-05-02 08:00:00,src_b\n")
    star = os.path.join(folder, "star")
    main(["load-file", "--star", star, "--file", path, "--batch-id", "5"])
    main(["show", "--star", star, "--analysis", "region_counts"])
    out = capsys.readouterr().out
    assert "loaded" in out and "Beta" in out
    counts = {r.region: r.trip_count for r in region_counts(Warehouse(spark, star).star()).collect()}
    assert counts == {"Alpha": 1, "Beta": 3}
