"""The session's study is shared by jobs, also when they run from several threads."""

import os
import threading

from cohortlab.plans import person_features
from cohortlab.plans.study import forget_studies, study_for


def test_threads_share_one_study_and_one_ingest(spark, sf0001):
    forget_studies()
    results, studies = [], []

    def job():
        studies.append(study_for(spark, sf0001))
        results.append(person_features.ingest_cohort(spark, sf0001).count())

    threads = [threading.Thread(target=job) for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len({id(s) for s in studies}) == 1
    assert len(set(results)) == 1 and results[0] > 0
    written = [d for d in os.listdir(studies[0].work_dir.removeprefix("file:")) if d.startswith("cohort")]
    assert sorted(written) == ["cohort", "cohort_quarantine"]
