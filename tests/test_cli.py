"""The command line: list the jobs, generate a shop, run a job on it."""

from shoplens.__main__ import main


def test_list_generate_and_run(spark, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out
    assert "reports:" in listed and "top_orders" in listed
    shop = str(tmp_path / "shop")
    main(["generate", shop, "--orders", "40", "--customers", "12", "--products", "6",
          "--seed", "2", "--as-of", "2025-11-08"])
    assert "order_lines:" in capsys.readouterr().out
    out = str(tmp_path / "top")
    main(["run", "top_orders", shop, "--out", out])
    top = spark.read.parquet(out)
    assert top.count() == 20
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, 21))
