"""Count-file and p-value parsers, shard merging and global numbering."""

from __future__ import annotations

from newsbeat.plans import counts
from tests.conftest import d

LINES = [("S", "S/unigram/part-0", 0, "((20140924,gain),2)"),
         ("S", "S/ngram/part-0", 0, "((20140924,up, sharply),3)"),
         ("S", "S/ngram/part-0", 1, "((20140924,(gain)),1)"),
         ("S", "S/ngram/part-1", 0, "((20140924,gain),5)"),
         ("S", "S/ngram/part-1", 1, "((20140924,gain),99999999999999999999)"),
         ("S", "S/ngram/part-1", 2, "not a record"),
         ("S", "S/sums/part-r-0", 0, "20140924 gain\t4"),
         ("T", "T/unigram/part-0", 0, "((20140101,zeta),1)")]

# Made-up p-value lines in both layouts, with dirty cases.
PVALUES = [("S", "('gain', 1e-05)"), ("S", "(loss,0.5)"), ("S", "('love's', 0.8)"),
           ("S", "('up, sharply', 0.3)"), ("S", "('caf\\xc3\\xa9', 0.5)"), ("S", "n/a"), ("S", ""),
           ("S", "('x', n/a)"), ("S", "(a,b,0.1)"), ("S", "('gain', 1e999)")]


def test_parsers(spark, make_tables):
    folder = make_tables(count_lines=LINES, pvalue_lines=PVALUES)
    rows = {(r["shard"], r["line_no"]): (r["news_date"], r["term"], r["n"])
            for r in counts.scan_term_counts(spark, folder).collect()}
    assert rows[("S/ngram/part-0", 0)] == (d("2014-09-24"), "up, sharply", 3)
    assert rows[("S/ngram/part-0", 1)] == (d("2014-09-24"), "(gain)", 1)
    assert ("S/ngram/part-1", 1) not in rows and len(rows) == 5
    tsv = [(r["term"], r["n"]) for r in counts.scan_term_counts_tsv(spark, folder).collect()]
    assert tsv == [("gain", 4)]
    pv = sorted((r["term"], r["p_value"]) for r in counts.scan_term_pvalues(spark, folder).collect())
    assert pv == [("caf\\xc3\\xa9", 0.5), ("gain", 1e-05), ("loss", 0.5), ("love's", 0.8), ("up, sharply", 0.3)]
    assert counts.pvalue_rejects(spark, folder).count() == 5


def test_merging(spark, make_tables):
    folder = make_tables(count_lines=LINES)
    merged = {(r["symbol"], r["term"]): r["n"] for r in counts.merge_counts(spark, folder).collect()}
    assert merged[("S", "gain")] == 7
    first = {r["term"]: r["n"] for r in counts.first_count_per_term(spark, folder).collect()}
    assert first["gain"] == 5
    shards = {(r["symbol"], r["key"]): r["n"] for r in counts.merge_count_shards(spark, folder).collect()}
    assert shards[("S", "(20140924,gain)")] == 7
    assert counts.count_shard_rejects(spark, folder).count() == 3


def test_sort_counts_numbers_the_whole_output(spark, make_tables):
    lines = [("S" if i % 3 else "T", f"x/ngram/p{i % 5}", i, f"((201401{1 + i % 28:02d},w{i % 17}),{i})")
             for i in range(300)]
    folder = make_tables(count_lines=lines)
    rows = counts.sort_counts(spark, folder).collect()
    ordered = sorted(rows, key=lambda r: (r["symbol"].encode(), r["key"].encode()))
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_merged_lines_round_trip(spark, make_tables, tmp_path):
    folder = make_tables(count_lines=LINES)
    out = str(tmp_path / "merged")
    merged = counts.merge_count_shards(spark, folder, out_dir=out)
    back = spark.read.text(out)
    from newsbeat.sources.lines import parse_opaque_counts
    from pyspark.sql import functions as F
    reread = parse_opaque_counts(back.select(F.col("symbol"), F.lit("S/ngram/x").alias("shard"),
                                             F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")))[0]
    assert sorted((r["symbol"], r["key"], r["n"]) for r in reread.collect()) == \
        sorted((r["symbol"], r["key"], r["n"]) for r in merged.collect())


def test_vocabulary_sketch_is_close(spark, data_root):
    exact = {r["symbol"]: 0 for r in counts.distinct_vocabulary(spark, f"{data_root}/sf0.01").collect()}
    for r in counts.distinct_vocabulary(spark, f"{data_root}/sf0.01").collect():
        exact[r["symbol"]] += 1
    approx = {r["symbol"]: r["terms"] for r in counts.approx_vocabulary_size(spark, f"{data_root}/sf0.01").collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_lines_with_a_final_line_break_are_rejected(spark):
    from newsbeat.sources import lines as parsers

    rows = [("IDX", "IDX/unigram/part-0", 0, "((20140904,rate),3)\r"), ("IDX", "IDX/sums/part-r-0", 0, "20140904 rate\t3\r"),
            ("IDX", "IDX/sums/part-r-0", 1, "('rate', 0.5)\n")]
    df = spark.createDataFrame(rows, "symbol string, shard string, line_no bigint, line string")
    for parse in (parsers.parse_term_counts, parsers.parse_tab_counts, parsers.parse_opaque_counts, parsers.parse_pvalues):
        assert parse(df)[0].collect() == []


def test_sums_beyond_bigint_are_reported(spark, make_tables):
    near = (1 << 63) - 2
    lines = [f"((20140924,{term}),{n})" for term, n in (("big", near), ("big", 5), ("edge", near), ("edge", 1), ("small", 2))]
    folder = make_tables(count_lines=[("IDX", "IDX/ngram/part-0", i, line) for i, line in enumerate(lines)])
    assert {r["term"]: r["n"] for r in counts.merge_counts(spark, folder).collect()} == {"big": None, "edge": near + 1, "small": 2}
    assert [(r["term"], int(r["total"])) for r in counts.overflowing_counts(spark, folder).collect()] == [("big", near + 5)]
