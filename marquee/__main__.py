"""Run one job over a folder of input tables and write its result.

    python -m marquee <job> <input-folder> <output-path> [--master local[8]]

Three jobs work on a stored catalog instead of a folder of tables:

    python -m marquee catalog_from_csv <export.csv> <catalog> [--overwrite]
    python -m marquee recommend <catalog> <output-path> --title "Amber Road"
    python -m marquee autocomplete <catalog> <output-path> --query amb

The result is written as Parquet (``--format json`` for JSON lines); the
write fails if the output path exists. ``python -m marquee --list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import sys

from marquee.operators.recommend import recommend as films_like
from marquee.operators.search import autocomplete as complete
from marquee.plans import catalog, clients, embeddings, keystrokes, recommend, search, streams, upkeep
from marquee.session import build_session
from marquee.sources.tables import input_table, read_table

JOBS = {
    "build_catalog": catalog.build_catalog,
    "build_catalog_trimmed": catalog.build_catalog_trimmed,
    "refresh_catalog": catalog.refresh_catalog,
    "quarantine_rejected_films": catalog.quarantine_rejected_films,
    "rejection_counts": catalog.rejection_counts,
    "catalog_id_conflicts": catalog.catalog_id_conflicts,
    "merge_catalog_snapshot": catalog.merge_catalog_snapshot,
    "snapshot_changes": catalog.snapshot_change_report,
    "tag_vocabulary": catalog.tag_vocabulary,
    "feature_ranges": catalog.feature_ranges,
    "scaled_feature_vectors": catalog.scaled_feature_vectors,
    "closest_titles": clients.closest_titles,
    "suggestion_picks": clients.suggestion_picks,
    "client_recommendations": clients.client_recommendations,
    "also_requested": clients.also_requested,
    "next_film_ranks": clients.next_film_ranks,
    "arrival_alerts": clients.arrival_alerts,
    "recommend_batch": recommend.recommend_batch,
    "item_similarity_table": recommend.item_similarity_table,
    "result_cards": recommend.result_cards,
    "export_recommendations_json": recommend.export_recommendations_json,
    "classify_rec_requests": recommend.classify_rec_requests,
    "ambiguous_titles": recommend.ambiguous_titles,
    "new_film_neighbors": recommend.new_film_neighbors,
    "autocomplete_batch": search.autocomplete_batch,
    "classify_search_requests": search.classify_search_requests,
    "export_suggestions_json": search.export_suggestions_json,
    "search_to_recommend": search.search_to_recommend,
    "debounce_search_terms": keystrokes.debounce_search_terms,
    "burst_suggestions": keystrokes.burst_suggestions,
    "zero_result_terms": keystrokes.zero_result_terms,
    "latest_suggestions": streams.latest_suggestions,
    "embedding_neighbors": embeddings.embedding_neighbors,
    "approx_similar_items": embeddings.approx_similar_items,
    "approx_embedding_neighbors": embeddings.approx_embedding_neighbors,
}


CATALOG_JOBS = ("catalog_from_csv", "follow_snapshots", "recommend", "autocomplete")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="path to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--title", help="title to recommend films for")
    parser.add_argument("--query", help="text to complete")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing catalog")
    parser.add_argument("--single-line", action="store_true", help="no value of the CSV export holds a line break")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, *CATALOG_JOBS])))
        return 0
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    if args.job not in JOBS and args.job not in CATALOG_JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, app_name=f"marquee {args.job}")
    if args.job == "catalog_from_csv":
        catalog.catalog_from_csv(spark, args.input, args.output, args.overwrite, not args.single_line)
        return 0
    if args.job == "follow_snapshots":
        films, updates = (input_table(spark, args.input, name) for name in ("film_rows", "film_updates"))
        upkeep.follow_snapshots(films, updates, args.output)
        return 0
    if args.job == "recommend":
        result = films_like(read_table(spark, args.input), args.title)
    elif args.job == "autocomplete":
        result = complete(read_table(spark, args.input), args.query)
    else:
        result = JOBS[args.job](spark, args.input)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
