"""End-to-end tests that run the corpus pipeline stages in sequence."""

import pytest

import corpus_pipeline
from stockledger.frames import create_small_table
from stockledger.llm.language import LanguageModel
from stockledger.llm.queries import read
from stockledger.sources.scratch import materialize
from tests.llm.test_jaccard import brute_force_similar_pairs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "n_lines",
    "set_id",
    "component_id",
    "rate",
    "n_copies",
    "ids",
    "domain",
]


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory):
    """Return the input rows and each stage's output rows for a sample with added edge cases and duplicates."""
    sample_df = read(spark, sample_dir, "documents")
    words = " ".join(
        row.text for row in sample_df.filter("lang = 'de'").orderBy("doc_id").take(20)
    ).split()
    words = [word for word in words if word.isalpha()]
    text_a, text_b, text_c = (" ".join(words[start::3][:300]) for start in range(3))
    lines = [" ".join(words[start::7][:30]) for start in range(6)]
    extra_rows = [
        *[
            (-1, None),
            (-2, ""),
            (-3, "12 34"),
            (None, text_c),
            (-4, " ".join(words * 60)),
        ],
        *[
            (-11, text_a),
            (-10, text_a),
            (-9, f"{text_a} und"),
            (-20, text_b),
            (-20, text_b),
        ],
        *[(-31, "\n".join(lines)), (-30, "\n".join([*lines[:-1], f"{lines[-1]} und"]))],
    ]
    docs = sample_df.union(
        create_small_table(
            spark, [(*row, None, None, None) for row in extra_rows], COLUMNS
        )
    )
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    ).write.parquet(f"{data_dir}/documents.parquet")
    read(spark, sample_dir, "labels").write.parquet(f"{data_dir}/labels.parquet")
    stage_dfs = [read(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.toArrow().to_pylist() for df in stage_dfs]


def get_doc_ids(rows):
    return [row["doc_id"] for row in rows]


def test_stages_preserve_input_columns(outputs):
    for rows in outputs[1:-1]:
        assert list(rows[0]) == list(outputs[0][0])
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_language_filter_rejects_only_unidentifiable_documents(outputs):
    rejected_ids = set(get_doc_ids(outputs[0])) - set(get_doc_ids(outputs[1]))
    assert {-1, -2, -3} <= rejected_ids and len(rejected_ids) < 0.01 * len(outputs[0])


def test_long_lines_are_deduplicated_across_documents(outputs):
    line_doc_pairs = {
        (line.strip(), row["doc_id"])
        for row in outputs[2]
        for line in row["text"].split("\n")
        if len(line) > 20
    }
    assert len(dict(line_doc_pairs)) == len(line_doc_pairs)
    assert -11 in get_doc_ids(outputs[2]) and -10 not in get_doc_ids(outputs[2])
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[2])


def test_keeps_one_document_per_duplicate_group(outputs):
    assert [
        get_doc_ids(outputs[3]).count(doc_id) for doc_id in (-11, -9, -20, None, -4)
    ] == [1, 0, 1, 1, 1]


def test_near_duplicate_is_removed_even_after_line_deduplication(outputs):
    assert [
        (-31 in get_doc_ids(rows), -30 in get_doc_ids(rows)) for rows in outputs[2:4]
    ] == [(True, True), (True, False)]
    retained_ids = set(get_doc_ids(outputs[3])) - {None}
    for rows in (outputs[0], outputs[3]):
        texts = {
            row["doc_id"]: row["text"] for row in rows if row["doc_id"] in retained_ids
        }
        assert not brute_force_similar_pairs(list(texts.values()), 5, 80)[1]


def test_corpus_without_language_labels_is_not_emptied(spark, sample_dir, caplog):
    docs = create_small_table(
        spark,
        [(1, "some words", None, None, None), (2, "12", None, None, None)],
        COLUMNS,
    )
    assert get_doc_ids(
        corpus_pipeline.filter_languages(spark, docs, sample_dir).collect()
    ) == [1]
    assert "no language was learned" in caplog.text
    with pytest.raises(ValueError, match="no language was learned"):
        corpus_pipeline.filter_languages(spark, docs, sample_dir, strict=True)
    assert (
        corpus_pipeline.filter_languages(
            spark, docs, sample_dir, LanguageModel([("en",)], {}), True
        ).count()
        == 1
    )


def test_mixing_downsamples_and_upsamples_documents(outputs):
    def spanish_share(rows):
        return sum(row["n_chars"] for row in rows if row["lang"] == "es") / sum(
            row["n_chars"] for row in rows
        )

    assert len(set(get_doc_ids(outputs[4]))) < min(len(outputs[3]), len(outputs[4]))
    assert all(row["text"] for row in outputs[4]) and spanish_share(
        outputs[4]
    ) > 1.2 * spanish_share(outputs[3])


def test_every_mixed_row_is_encoded(outputs):
    assert sorted(get_doc_ids(outputs[5]), key=str) == sorted(
        get_doc_ids(outputs[4]), key=str
    )
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["offsets"]) - 1 > 0
        for row in outputs[5]
    )


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
