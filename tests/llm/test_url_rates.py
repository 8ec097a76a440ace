"""Block rates of suffixes count every labelled URL, not only those that fit the trees."""

from __future__ import annotations

from meridian.llm.url_filter import UrlModel


def test_rates_count_all_labelled_urls(spark):
    rows = [(f"http://s{k % 50}.example/{k}", f"s{k % 50}.example", f"/{k}", k % 2) for k in range(400)]
    model = UrlModel(spark.createDataFrame(rows, "url string, host string, path string, blocked int"), max_rows=40)
    rates = {r.suffix: r.rate for r in model.rates.collect()}
    assert rates == {"example": 0.5} | {f"s{k}.example": (8 * (k % 2) + 2.5) / 13 for k in range(50)}
