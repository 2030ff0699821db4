"""Serve quote requests using the stored route means and the Production models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.jobs.gold import read_gold
from tripflow.jobs.serving import MODEL_NAMES, production_models
from tripflow.operators.pairs import route_distances
from tripflow.quoting import quotes
from tripflow.quoting.destinations import (
    build_candidate_routes,
    rank_for_requests,
    with_top_destinations,
)
from tripflow.quoting.scenarios import to_scenarios
from tripflow.runtime import run_concurrently, repartition_to_cores


class Estimator:
    """Quote estimator with one method per view. Each takes a ``schemas.QUOTE_REQUESTS`` DataFrame.

    Invalid requests produce no rows. Models and distances are loaded once at construction, which
    fails if a model has no Production version.
    """

    def __init__(
        self,
        zones: DataFrame,
        gold_dir: str,
        registry_dir: str,
        model_names: Sequence[str] = MODEL_NAMES,
    ):
        spark = zones.sparkSession
        loaders = [
            lambda: production_models(spark, registry_dir, model_names),
            lambda: route_distances(read_gold(spark, gold_dir, "dist_media")),
        ]
        (self._fare, self._duration), self._distances = run_concurrently(spark, loaders)
        self._zones = zones

    def page(self, requests: DataFrame) -> DataFrame:
        """Return all data for the estimator page, in one row per request.

        Includes the quote, its curves by hour (0 first) and weekday (Monday first), and the IDs of
        the cheapest and most expensive destinations (empty arrays if none qualify).
        """
        curves = {
            "hourly_fares": quotes.hourly_curve(self._fare),
            "hourly_durations": quotes.hourly_curve(self._duration),
            "weekday_fares": quotes.weekday_curve(self._fare),
        }
        pages = with_top_destinations(
            self._scenarios(requests), self._candidates(), self._fare
        )
        return pages.withColumns(curves).selectExpr(
            "request_id",
            "hourly_fares[hour] AS fare",
            "hourly_durations[hour] AS duration_min",
            *curves,
            "cheapest_ids",
            "priciest_ids",
        )

    def card(self, requests: DataFrame) -> DataFrame:
        """Estimate fare, duration, cost per kilometre and speed."""
        return quotes.build_quote_summaries(
            self._scenarios(requests), self._fare, self._duration
        )

    def hours(self, requests: DataFrame) -> DataFrame:
        """Estimate fare and duration for each hour of the requested day."""
        return quotes.quotes_by_hour(
            self._scenarios(requests), self._fare, self._duration
        )

    def weekdays(self, requests: DataFrame) -> DataFrame:
        """Estimate fare and duration for each day of the week at the requested hour."""
        return quotes.quotes_by_weekday(
            self._scenarios(requests), self._fare, self._duration
        )

    def against_average(self, requests: DataFrame) -> DataFrame:
        """Compare fare and duration at the requested hour with the daily average."""
        return quotes.compare_to_daily_average(
            self._scenarios(requests), self._fare, self._duration
        )

    def both_ways(self, requests: DataFrame) -> DataFrame:
        """Quote both the outbound and the return trip."""
        scenarios = self._scenarios(requests)
        return quotes.quotes_with_return_trip(
            scenarios, self._distances, self._fare, self._duration
        )

    def destinations(self, requests: DataFrame) -> DataFrame:
        """Rank the origin's cheapest and most expensive destinations, with names and fares."""
        scenarios = self._scenarios(requests)
        return rank_for_requests(scenarios, self._candidates(), self._zones, self._fare)

    def _scenarios(self, requests: DataFrame) -> DataFrame:
        return to_scenarios(
            repartition_to_cores(requests, "request_id"), self._zones, self._distances
        )

    def _candidates(self) -> DataFrame:
        return build_candidate_routes(self._zones, self._distances)
