"""Command-line runner for the jobs.

    python -m newsflow collect   --tables DIR --out DIR [--start D --end D]
    python -m newsflow backfill  --tables DIR --out DIR --start D --end D
    python -m newsflow original  --tables DIR --out DIR
    python -m newsflow summarize --tables DIR --out DIR [--summarizer MODULE:FACTORY] [--replies]
    python -m newsflow infer     --tables DIR --out DIR [--summarizer MODULE:FACTORY]
    python -m newsflow search    --tables DIR --out DIR
    python -m newsflow evaluate  --tables DIR --out DIR
    python -m newsflow query AREA.NAME --tables DIR --out DIR

``--summarizer`` names a function without arguments that returns a summarizer, such as an
``EndpointSummarizer`` for a hosted model; without it, the first ``--words`` words are the summary.
``summarize`` keeps every model call under ``--out`` and repeats failed ones only; with ``--replies`` it also
uses the received replies of the model that the summarizer is named after.

``--tables`` is a folder of ``<table>.parquet``; results are written under
``--out``.  The session's ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json

from newsflow.functions.summarizers import LeadSummarizer
from newsflow.plans import agents, collection, enrichment, evaluation, replies, search
from newsflow.session import build_session
from newsflow.sources.tables import read_table
from newsflow.streaming import agents as stream_agents
from newsflow.streaming import collect as stream_collect
from newsflow.streaming import enrich as stream_enrich
from newsflow.streaming import landing as stream_landing

QUERY_MODULES = {
    "collection": collection, "search": search, "enrichment": enrichment, "replies": replies,
    "evaluation": evaluation, "agents": agents, "stream_agents": stream_agents,
    "stream_collect": stream_collect, "stream_enrich": stream_enrich,
    "stream_landing": stream_landing}


def _summarizer(name: str | None, words: int):
    """The summarizer that the factory ``module:function`` makes."""
    if not name:
        return LeadSummarizer(words)
    module, _, factory = name.partition(":")
    return getattr(importlib.import_module(module), factory)()


def _query(name: str):
    """The query ``area.function``.  Functions that a module only imports are not queries."""
    area, _, function = name.partition(".")
    module = QUERY_MODULES.get(area)
    fn = getattr(module, function, None)
    if (getattr(fn, "__module__", None) != getattr(module, "__name__", "")
            or list(inspect.signature(fn).parameters)[:2] != ["spark", "tables_dir"]):
        raise SystemExit(f"unknown query {name!r}; name it as in collection.collect_news")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newsflow")
    parser.add_argument("job", choices=["collect", "backfill", "original", "summarize", "infer",
                                        "search", "evaluate", "query"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--words", type=int, default=60)
    parser.add_argument("--summarizer")
    parser.add_argument("--replies", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tables = args.tables
    if args.job == "collect":
        run = collection.run_collect_news(read_table(spark, tables, "news_articles"),
                                          read_table(spark, tables, "topic_rules"), args.out,
                                          args.start, args.end)
        counts = run["accounting"].orderBy("run_date").collect()
        print(json.dumps({"days": len(counts),
                          "staged": sum(r.n_staged for r in counts)}))
    elif args.job == "backfill":
        rows = collection.run_backfill(read_table(spark, tables, "news_articles"),
                                       read_table(spark, tables, "topic_rules"), args.out,
                                       args.start, args.end)
        print(json.dumps({"staged": rows.count()}))
    elif args.job == "original":
        run = enrichment.run_original_zone(read_table(spark, tables, "staged_objects"),
                                           args.out)
        print(json.dumps({"accepted": run["zone"].count(),
                          "quarantined": run["quarantine"].count()}))
    elif args.job == "summarize":
        run = enrichment.run_summarized_zone(read_table(spark, tables, "staged_objects"),
                                             _summarizer(args.summarizer, args.words), args.out,
                                             replies=read_table(spark, tables, "endpoint_replies") if args.replies else None)
        print(json.dumps({"chunks": run["summaries"].count(),
                          "quarantined": run["quarantine"].count()}))
    elif args.job == "infer":
        run = evaluation.run_summarize_eval_corpus(read_table(spark, tables, "eval_corpus"),
                                                   _summarizer(args.summarizer, args.words), args.out)
        print(json.dumps({"summarized": run["n_summarized"], "rejected": run["n_rejected"]}))
    elif args.job == "search":
        rows = search.run_export_search_results(read_table(spark, tables, "search_responses"),
                                                read_table(spark, tables, "topic_rules"), args.out)
        print(json.dumps({"objects": rows.count()}))
    elif args.job == "evaluate":
        run = evaluation.run_evaluation(read_table(spark, tables, "eval_corpus"),
                                        read_table(spark, tables, "eval_summaries"),
                                        read_table(spark, tables, "token_vectors"), args.out)
        for row in run["report"].collect():
            print(json.dumps(row.asDict()))
    else:
        if not args.name:
            raise SystemExit("query needs a name")
        _query(args.name)(spark, tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
