import os

from jobvault import jobs
from jobvault.operators import salary_model


def test_model_beats_the_mean_on_held_out_vacancies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    r = salary_model.held_out_error(jobs.stage(spark, folder)).first()
    assert r.test_rows > 50
    assert r.model_rmse < r.mean_rmse


def test_every_vacancy_without_salary_gets_one_estimate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = jobs.salary_estimate_model(spark, folder)
    rows = salary_model.vacancy_rows(jobs.stage(spark, folder))
    missing = rows.where("value IS NULL").count()
    assert est.count() == missing == est.select("id").distinct().count()
    assert est.where("estimate IS NULL OR estimate <= 0").count() == 0
