"""Test that task code can be unpickled on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from hazecast.llm import (
    bpe,
    jaccard,
    key_counts,
    passages,
    pii_candidates,
    quality,
    secret_scan,
    substring_dedup,
)

LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['hazecast'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_is_pickled_by_value():
    task_code = [
        (
            secret_scan._build_postings,
            secret_scan.small_slices,
            secret_scan.DEFAULT_RULES,
            pii_candidates.propose,
        ),
        (
            bpe._lookup_lexicon_segments,
            bpe._read_lexicon,
            bpe.split_words,
            bpe.release_memory,
        ),
        (
            quality.QualityModel,
            quality.TrainingConfig(),
            jaccard.shingle_sets,
            jaccard.CountTree,
        ),
        (key_counts.CorpusCounts, key_counts._pack, key_counts._unpack),
        (
            passages.anchor_runs,
            passages._merge_and_split_runs,
            substring_dedup.suffix_array,
        ),
    ]
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=cloudpickle.dumps(task_code),
        check=True,
    )
