"""Command line: load trip files into a star, watch a folder, or print an analysis.

    python -m tripstar load-file --star ROOT --file PATH --batch-id N [--attempt A]
    python -m tripstar watch --star ROOT --folder DIR --checkpoint DIR [--files-per-trigger K] [--every '1 minute']
    python -m tripstar show --star ROOT --analysis latest_datasource_top_regions
"""

from __future__ import annotations

import argparse

from tripstar.plans import analytics
from tripstar.plans.ingest import ingest_file
from tripstar.session import build_session
from tripstar.sources.warehouse import Warehouse
from tripstar.streaming import run_delivery_stream

ANALYSES = {
    "region_counts": analytics.region_counts,
    "top_regions": analytics.top_regions,
    "latest_datasource_top_regions": analytics.latest_datasource_top_regions,
    "latest_datasource_per_region": analytics.latest_datasource_per_region,
    "regions_for_datasource": analytics.regions_for_datasource,
    "region_summary": analytics.region_summary,
    "busiest_locations": analytics.busiest_locations,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tripstar")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load-file", help="load one trip file as one delivery")
    load.add_argument("--star", required=True)
    load.add_argument("--file", required=True)
    load.add_argument("--batch-id", type=int, required=True)
    load.add_argument("--attempt", type=int, default=1)
    watch = sub.add_parser("watch", help="load every file now in a folder, resuming from a checkpoint")
    watch.add_argument("--star", required=True)
    watch.add_argument("--folder", required=True)
    watch.add_argument("--checkpoint", required=True)
    watch.add_argument("--files-per-trigger", type=int, default=1)
    watch.add_argument("--every", help="keep watching, triggering at this interval (e.g. '1 minute')")
    show = sub.add_parser("show", help="print an analysis of the star")
    show.add_argument("--star", required=True)
    show.add_argument("--analysis", choices=sorted(ANALYSES), required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.star).create()
    if args.command == "load-file":
        ingest_file(wh, args.file, args.batch_id, args.attempt).reports.show(truncate=False)
    elif args.command == "watch":
        query = run_delivery_stream(spark, args.folder, wh, args.checkpoint, args.files_per_trigger, every=args.every)
        if query is not None:
            query.awaitTermination()
        wh.load_log().orderBy("load_id", "received_at").show(truncate=False)
    else:
        ANALYSES[args.analysis](wh.star()).show(truncate=False)


if __name__ == "__main__":
    main()
