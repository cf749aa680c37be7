"""Tests for interrupting and resuming a multi-stage pipeline."""

import pytest

from clickloom.llm.staging import run_stages
from tests.llm.corpus import documents


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner for named filter stages that returns the executed names and all row counts."""

    def run_filters(input_dir: str, *stage_names: str) -> tuple[list[str], list[int]]:
        conditions = {
            "even": "doc_id % 2 = 0",
            "low": "doc_id < 5",
            "stop": "1 / 0 > doc_id",
        }
        executed_stages = []

        def make_stage(name: str) -> tuple:
            def stage(spark, docs, corpus_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        outputs = run_stages(
            spark, list(map(make_stage, stage_names)), input_dir, f"{tmp_path}/out"
        )
        return executed_stages, [output.rows for output in outputs]

    return run_filters


def test_failed_run_resumes_after_last_completed_stage(spark, stored, run):
    corpus_dir = stored(documents(spark, dict.fromkeys(range(10), "text")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run(corpus_dir, "even", "stop")
    assert run(corpus_dir, "even", "low") == (["low"], [5, 3])
    assert run(corpus_dir, "even", "low") == ([], [5, 3])


def test_reruns_stages_when_order_or_corpus_changes(spark, stored, run):
    corpus_dir = stored(documents(spark, dict.fromkeys(range(20), "text")))
    assert run(corpus_dir, "even", "low") == (["even", "low"], [10, 3])
    assert run(corpus_dir, "low", "even") == (["low", "even"], [5, 3])
    stored(documents(spark, []))
    assert run(corpus_dir, "even", "low") == (["even", "low"], [0, 0])
