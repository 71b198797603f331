"""Exports keep every value, reruns replace what was there, and reports read in a sensible order."""
from matchstats.plans.reports import print_report, reading_order
from matchstats.sources.storage import EXPORT_FORMAT, export_table


def test_exported_names_return_unchanged(spark, scratch_dir):
    names = [(k, n) for k, n in enumerate([" Ann Lee ", 'the "Wall", Jr.', "Élan\nZøol", "tab\tname", None])]
    for _ in range(2):
        export_table(spark.createDataFrame(names, "id long, name string"), f"{scratch_dir}/names")
    found = spark.read.schema("id long, name string").options(**EXPORT_FORMAT).csv(f"{scratch_dir}/names")
    assert sorted(map(tuple, found.collect())) == names


def test_reports_read_from_young_to_old_and_by_rank(spark, capsys):
    keys = ["age_bracket=Under 20; surface=Clay", "age_bracket=20-22; surface=Clay", "age_bracket=35+; surface=Clay"]
    assert sorted(keys[::-1], key=reading_order) == keys
    rows = [(1, "top", f"rank={k}; player_name=P{k}", "spread", 0.5) for k in (10, 2, 1)]
    print_report(spark.createDataFrame(rows, "section_order int, section string, key string, metric string, value double"))
    printed = capsys.readouterr().out
    assert printed.index("rank=1;") < printed.index("rank=2;") < printed.index("rank=10;")
