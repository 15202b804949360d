"""Test that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from linemill.llm import tasks
from linemill.llm.pitman_yor import SamplerConfig, fit_language_model, score_texts
from linemill.llm.queries import WORD_TOKENIZER
from linemill.llm.token_files import read_token_files, write_token_files
from linemill.llm.tokenizing import tokenizer_path
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def stored_tokens(docs, folder):
    write_token_files(
        docs, tokenizer_path(WORD_TOKENIZER), folder, end_id=2, file_tokens=1000
    )
    return read_token_files(docs.sparkSession, folder)


def sampled_scores(docs, _):
    return score_texts(docs, fit_language_model(docs, SamplerConfig(n_sweeps=1)))


@pytest.mark.parametrize("job", [stored_tokens, sampled_scores])
def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch, job):
    docs = documents(spark, [(n, generate_text(50, n)) for n in range(40)])
    expected = collect_sorted_rows(job(docs, f"{tmp_path}/steady"))
    original_map_batches = tasks.map_batches

    def flaky_map_batches(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("this attempt is meant to fail")

        return original_map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(tasks, "map_batches", flaky_map_batches)
    assert collect_sorted_rows(job(docs, f"{tmp_path}/flaky")) == expected
