import pytest

from tastemill import cli
from tastemill.sources.files import StagingArea
from tests import odd_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_end_to_end_from_files_to_recommendations(run, odd_folder, store, capsys):
    input_args = " ".join(
        f"--{kind}s {odd_folder}/{kind}_lines.parquet"
        for kind in ("item", "rating", "tag")
    )
    store_path = store.root.path
    assert run(f"load {input_args} --output {store_path} --strict") == 1
    assert "malformed" in capsys.readouterr().err and store.tables() == []

    model_args = "--factors 2 --iterations 1"
    assert (
        run(
            f"refresh {input_args} --output {store_path} --run-id a --genres {odd_folder} {model_args}"
        )
        == 0
    )
    assert (
        run(
            f"similar-items --source {store_path} --output {store_path} {model_args} --threshold 0.9"
        )
        == 0
    )
    assert (
        run(
            f"report mean_rating_no_sentinel --source {store_path} --publish-to {store_path}"
        )
        == 0
    )
    assert run(f"show --source {store_path}") == 0
    published_tables = set(capsys.readouterr().out.split())
    assert {
        "genre_charts",
        "user_recs",
        "similar_items",
        "mean_rating_no_sentinel",
    } <= published_tables
    assert run(f"show ratings --source {store_path} --id {odd_tables.HOT_USER}") == 0
    assert str(odd_tables.HOT_USER) in capsys.readouterr().out

    pair_count = store.read("ratings").select("user_id", "item_id").distinct().count()
    assert (
        run(f"update {input_args} --output {store_path} --start-from {odd_folder}") == 0
    )
    assert (
        store.read("ratings").count()
        == store.read("ratings_by_item").count()
        == pair_count
    )


def test_merge_commands_initialize_tables_once(run, odd_folder, store, capsys):
    path_args = f"--source {odd_folder} --output {store.root.path}"
    ratings_arg = f"--ratings {odd_folder}/rating_lines.parquet"
    assert run(f"merge-items --items {odd_folder}/item_lines.parquet {path_args}") == 0
    assert run(f"merge-ratings {ratings_arg} {path_args}") == 0
    assert run(f"add-ratings {ratings_arg} --batch one {path_args}") == 0
    assert run(f"add-ratings {ratings_arg} --batch one {path_args}") == 0
    assert "added before" in capsys.readouterr().out
    assert {"keyed_catalogue", "current_ratings", "monthly_totals"} <= set(
        store.tables()
    )


def test_standalone_load_steps_and_recommendations_from_stored_vectors(
    run, odd_folder, store, capsys, monkeypatch
):
    items_arg, ratings_arg, tags_arg = (
        f"--{kind}s {odd_folder}/{kind}_lines.parquet"
        for kind in ("item", "rating", "tag")
    )
    output_arg = f"--output {store.root.path}"
    assert run(f"quarantine {items_arg} {ratings_arg} {tags_arg} {output_arg}") == 0
    assert run(f"rebuild-search {items_arg} {tags_arg} {output_arg}") == 0
    assert run(f"neighbours --source {odd_folder} {output_arg} --approximate") == 0
    assert run(f"recommend --source {odd_folder} {output_arg}") == 0
    assert store.tables() == [
        "quarantine",
        "search_index",
        "similar_items",
        "user_recs",
    ]

    monkeypatch.setattr(StagingArea, "_published", {})
    assert (
        run(
            f"recommend --source {odd_folder} {output_arg} --list-length 3 --unseen-only"
        )
        == 0
    )
    user_recs = store.read("user_recs").collect()
    recommended_pairs = {
        (row.user_id, rec.item_id) for row in user_recs for rec in row.recs
    }
    assert max(len(row.recs) for row in user_recs) == 3
    assert recommended_pairs.isdisjoint(row[:2] for row in odd_tables.RATINGS)
    assert run(f"superseded --source {store.root.path}") == 0
    [superseded_path] = capsys.readouterr().out.split()
    assert (
        not store.spark.read.parquet(f"{superseded_path}/user_recs")
        .filter("size(recs) > 3")
        .isEmpty()
    )

    export_args = f"--source {store.root.path} --output {store.root.path}-served"
    assert run(f"export-results {export_args} --option compression=gzip") == 0
    assert capsys.readouterr().out.split() == ["user_recs", "item_recs"]


def test_date_option_applies_only_to_date_based_reports(run, odd_folder, store):
    report_args = (
        f"--source {odd_folder} --date 1970-01-01 --publish-to {store.root.path}"
    )
    assert run(f"report recent_popularity {report_args}") == 0
    timestamps_in_window = [
        ts for *_, ts in odd_tables.RATINGS if ts is not None and -92 * 86_400 <= ts < 0
    ]
    assert sum(
        row["count"] for row in store.read("recent_popularity").collect()
    ) == len(timestamps_in_window)
    with pytest.raises(SystemExit):
        run(f"report mean_rating {report_args}")


def test_missing_table_error_includes_table_name(run, tmp_path, capsys):
    assert run(f"offline --source {tmp_path} --output {tmp_path}") == 1
    assert "no table 'ratings'" in capsys.readouterr().err


def test_reports_are_listed(run, capsys):
    assert run("reports") == 0
    assert "genre_top10" in capsys.readouterr().out
