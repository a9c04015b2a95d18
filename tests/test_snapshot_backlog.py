from rinkline.plans import live
from rinkline.sources import tables as input_tables


def test_text_file_backlog_ignores_parquet_batch_size_limit(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(input_tables, "BATCH_BYTES_PER_CORE", 1)
    (snapshots_dir := tmp_path / "snapshots").mkdir()
    for i in range(3):
        # The snapshots are synthetic test data.
        (snapshots_dir / f"2018020001_{i}_20181001T00000{i}Z.json").write_text(
            '{"gameData": {}}'
        )
    outcomes_df = live.follow_saved_snapshots(
        spark, empty_dir, f"{tmp_path}/job", snapshots_path=str(snapshots_dir)
    )
    assert [row.outcome for row in outcomes_df.collect()] == ["followed"] * 3
    assert len(list(tmp_path.glob("job/**/_stream/commits/[0-9]*"))) == 1
