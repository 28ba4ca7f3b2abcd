"""Command-line entry points: ``spark-submit carecast/cli.py ...`` or ``python -m carecast.cli ...``.

Examples::

    python -m carecast.cli build-panel /data/src /data/out/panel --start 2023-10-01 --end 2024-12-30
    python -m carecast.cli validate /data/src /data/out/checked
    python -m carecast.cli train /data/out/panel /data/out/model --seed 42
    python -m carecast.cli score /data/out/panel /data/out/model/bundle /data/out/predictions
    python -m carecast.cli score-latest /data/src /data/out/model/bundle /data/out/latest
    python -m carecast.cli triage /data/src /data/out/model/bundle /data/out/triage
    python -m carecast.cli forecast /data/src /data/out/forecast
    python -m carecast.cli reasons /data/src /data/out/reasons
    python -m carecast.cli compare /data/out/panel /data/out/compare
    python -m carecast.cli cost /data/out/compare /data/out/cost_summary
"""

from __future__ import annotations

import argparse
import datetime as dt

from carecast.session import get_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carecast")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("build-panel", help="build and write the labelled resident-week panel")
    p.add_argument("source_dir")
    p.add_argument("out_path")
    p.add_argument("--start", type=_date, default=dt.date(2023, 10, 1))
    p.add_argument("--end", type=_date, default=dt.date(2024, 12, 30))

    p = sub.add_parser("validate", help="write clean and quarantine tables of the source rows")
    p.add_argument("source_dir")
    p.add_argument("out_dir")

    p = sub.add_parser("train", help="train the two-stage model; writes the bundle and a runs table")
    p.add_argument("panel_path")
    p.add_argument("out_dir")
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("score", help="score a panel with a saved bundle")
    p.add_argument("panel_path")
    p.add_argument("bundle_path")
    p.add_argument("out_path")

    for name, text in (("score-latest", "score each resident's newest week with a saved bundle"),
                       ("triage", "list per facility whom to look after first in the coming week")):
        p = sub.add_parser(name, help=text)
        p.add_argument("source_dir")
        p.add_argument("bundle_path")
        p.add_argument("out_path")

    for name, text in (("forecast", "expected claims and costs per facility for the coming week, beside earlier ones"),
                       ("reasons", "triage lists with the reasons for each score, from a newly trained model")):
        p = sub.add_parser(name, help=text)
        p.add_argument("source_dir")
        p.add_argument("out_path")

    p = sub.add_parser("strategies", help="train the claim strategies on a panel, price them on later weeks")
    p.add_argument("panel_path")
    p.add_argument("out_dir")

    p = sub.add_parser("compare", help="compare main, logistic and prior models; write predictions and metrics")
    p.add_argument("panel_path")
    p.add_argument("out_dir")
    p.add_argument("--claim-main", default="boosted", choices=("boosted", "forest"))
    p.add_argument("--type-main", default="forest", choices=("boosted", "forest"))

    p = sub.add_parser("cost", help="summarise strategy costs from a folder of prediction tables")
    p.add_argument("prediction_dir")
    p.add_argument("out_path")

    args = parser.parse_args(argv)
    spark = get_session(args.master)
    if args.command == "build-panel":
        from carecast.plans.panel import build_weekly_panel_job
        build_weekly_panel_job(spark, args.source_dir, args.out_path, args.start, args.end)
    elif args.command == "validate":
        from carecast.plans.panel import validate_job
        validate_job(spark, args.source_dir, args.out_dir)
    elif args.command == "train":
        from carecast.plans.modeling import train_job
        train_job(spark, args.panel_path, args.out_dir, args.seed).show(truncate=False)
    elif args.command == "score":
        from carecast.plans.bundle import score_job
        score_job(spark, args.panel_path, args.bundle_path, args.out_path)
    elif args.command == "score-latest":
        from carecast.plans.modeling import score_latest_job
        score_latest_job(spark, args.source_dir, args.bundle_path, args.out_path)
    elif args.command == "triage":
        from carecast.plans.decisions import triage_job
        triage_job(spark, args.source_dir, args.bundle_path, args.out_path)
    elif args.command == "forecast":
        from carecast.plans.outlook import facility_claim_forecast
        facility_claim_forecast(spark, args.source_dir, args.out_path)
    elif args.command == "reasons":
        from carecast.plans.outlook import claim_score_reasons
        claim_score_reasons(spark, args.source_dir, args.out_path)
    elif args.command == "strategies":
        from carecast.plans.decisions import strategy_cost_run
        from carecast.plans.modeling import model_data_from_table
        strategy_cost_run(model_data_from_table(spark, args.panel_path), args.out_dir).show(truncate=False)
    elif args.command == "compare":
        from carecast.plans.modeling import model_comparison_job
        claim, kind = model_comparison_job(spark, args.panel_path, args.out_dir, args.claim_main, args.type_main)
        claim.show(truncate=False)
        kind.show(truncate=False)
    elif args.command == "cost":
        from carecast.plans.strategies import strategy_cost_job
        strategy_cost_job(spark, args.prediction_dir, args.out_path).show(truncate=False)


if __name__ == "__main__":
    main()
