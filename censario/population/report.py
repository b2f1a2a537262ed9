"""Tables, chart data and headline figures for the population report, computed for all regions at once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from censario.functions.formatting import number_text, format_percent, rate_text
from censario.functions.numbers import percent, ratio
from censario.functions.sql import unpivot_records, exprs, listed, literal, literals
from censario.operators.joins import join_aggregated_lookup, with_group_aggregates
from censario.operators.ordering import first_per_key, max_group_size, number_rows
from censario.population.calendar import CALENDAR, Calendar
from censario.population.growth import select_municipal_units, compute_unit_rates
from censario.population.territory import get_region_states

# Territorial levels compared in each region's tables and charts.
_COMPARISON_LEVELS = ("region", "state", "country")


@dataclass(frozen=True)
class RegionalReport:
    """Report data built from the hierarchy, unit counts and unit rates. Every result is keyed by ``meso_co``."""

    territory: DataFrame
    counts: DataFrame
    rates: DataFrame
    calendar: Calendar = CALENDAR

    @classmethod
    def from_counts(
        cls, territory: DataFrame, counts: DataFrame, calendar: Calendar = CALENDAR
    ) -> "RegionalReport":
        return cls(territory, counts, compute_unit_rates(counts, calendar), calendar)

    def population_table(self) -> DataFrame:
        """Return formatted totals by census for the municipalities, then their region, state and country."""
        format_exprs = {
            f"y{year}": number_text(f"total{year}") for year in self.calendar.years
        }
        return self._printed(self._table_rows(self.counts, self._totals), format_exprs)

    def urbanization_table(self) -> DataFrame:
        """Return urban shares by census, always computed from counts, with the population table's row layout."""
        years = self.calendar.years
        format_exprs = {
            f"y{year}": format_percent(percent(f"urb{year}", f"total{year}"), 1)
            for year in years
        }
        return self._printed(
            self._table_rows(
                self.counts, self._totals + [f"urb{year}" for year in years]
            ),
            format_exprs,
        )

    def growth_table(self) -> DataFrame:
        """Return annual growth rates by period, with the population table's row layout."""
        format_exprs = {column: rate_text(column) for column in self._rate_columns}
        return self._printed(
            self._table_rows(self.rates, self._rate_columns), format_exprs
        )

    def participation_table(self) -> DataFrame:
        """Return each municipality's percentage of its region's summed municipal counts, plus a ``Total`` row."""
        years = self.calendar.years
        members = select_municipal_units(self.counts, self.territory).selectExpr(
            "meso_co", "munic_co", "ut", *self._totals
        )
        sum_exprs = [f"sum(total{year}) AS sum{year}" for year in years]
        shares = with_group_aggregates(
            members, ["meso_co"], sum_exprs, spread_by="munic_co"
        ).selectExpr(
            "meso_co",
            "0 AS section",
            "munic_co",
            "ut",
            *(
                f"{percent(f'total{year}', f'sum{year}')} AS share{year}"
                for year in years
            ),
        )
        total_share_exprs = [
            f"if(sum(total{year}) != 0, 100D, 0D) AS share{year}" for year in years
        ]
        totals = members.groupBy("meso_co").agg(
            *exprs("1 AS section", "'Total' AS ut", *total_share_exprs)
        )
        format_exprs = {f"y{year}": format_percent(f"share{year}", 1) for year in years}
        return self._printed(
            shares.unionByName(totals, allowMissingColumns=True), format_exprs
        )

    def growth_comparison(self) -> DataFrame:
        """Return formatted region, state and country growth rates, with one row per region and period."""
        unpivot_expr = unpivot_records(
            {
                "row_no": row_no,
                "period": literal(period.label),
                **{level: f"{level}.{period.column}" for level in _COMPARISON_LEVELS},
            }
            for row_no, period in enumerate(self.calendar.periods, start=1)
        )
        return (
            self._beside_parents(self.rates, self._rate_columns)
            .selectExpr("meso_co", unpivot_expr)
            .selectExpr(
                "meso_co",
                "row_no",
                "period",
                *(
                    f"{rate_text(level)} AS {level}_rate"
                    for level in _COMPARISON_LEVELS
                ),
            )
        )

    def growth_series(self) -> DataFrame:
        """Return unrounded rates for charting the country (``unit_no`` 1), state (2) and region (3)."""
        unpivot_expr = unpivot_records(
            {"unit_no": i, "unit": level}
            for i, level in enumerate(reversed(_COMPARISON_LEVELS), start=1)
        )
        return (
            self._beside_parents(self.rates, self._rate_columns)
            .selectExpr("meso_co", unpivot_expr)
            .filter("unit IS NOT NULL")
            .selectExpr("meso_co", "unit_no", "unit.*")
            .selectExpr("*", self._rates_by_period)
            .selectExpr("meso_co", "period", "unit_no", "ut", "rate")
        )

    def growth_ranking(self) -> DataFrame:
        """Return non-null municipal rates, ranking municipalities within each region by ascending mean rate."""
        rate_sum = " + ".join(f"coalesce({column}, 0)" for column in self._rate_columns)
        non_null_count = " + ".join(
            f"int({column} IS NOT NULL)" for column in self._rate_columns
        )
        with_mean_rate = (
            select_municipal_units(self.rates, self.territory)
            .selectExpr("*", f"{ratio(rate_sum, non_null_count)} AS mean_rate")
            .filter("mean_rate IS NOT NULL")
        )
        sort_keys = ["round(mean_rate, 12)", "ut", "munic_co"]
        return (
            number_rows(
                with_mean_rate,
                ["meso_co"],
                sort_keys,
                "rank_no",
                at_most=self._largest_region,
            )
            .selectExpr("*", self._rates_by_period)
            .filter("rate IS NOT NULL")
            .selectExpr(
                "munic_co",
                "period",
                "meso_co",
                "ut",
                "rate",
                "mean_rate",
                "int(rank_no) AS rank_no",
            )
        )

    def named_shares(self, selected: DataFrame) -> DataFrame:
        """Return formatted regional shares for the ``selected`` municipalities (``munic_co``), plus a ``Total`` row.

        The total is missing for any year in which one of their counts is null.
        """
        format_exprs = {
            f"y{year}": rate_text(ratio(f"total{year}", f"region_total{year}"))
            for year in self.calendar.years
        }
        return self._printed(self._named_beside_region(selected), format_exprs)

    def named_share_series(self, selected: DataFrame) -> DataFrame:
        """Return the unformatted values of :meth:`named_shares` by census. Total rows have a null ``munic_co``."""
        unpivot_expr = unpivot_records(
            {
                "ano": year,
                "pop": f"total{year}",
                "share": ratio(f"total{year}", f"region_total{year}"),
            }
            for year in self.calendar.years
        )
        return self._named_beside_region(selected).selectExpr(
            "meso_co", "munic_co", "ut", unpivot_expr
        )

    def leading_shares(self, municipality_codes: Sequence[int] = ()) -> DataFrame:
        """Return the selected municipalities' shares of their region's population by census.

        Defaults to each region's two largest municipalities in the latest census. ``joint_share`` covers all
        selected municipalities in the region; the two largest are also reported individually.
        Null counts propagate to every share that depends on them and are never treated as 0.
        """
        latest_column = f"total{self.calendar.latest_year}"
        units = select_municipal_units(self.counts, self.territory)
        rank_expr = f"row_number() OVER (PARTITION BY meso_co ORDER BY {latest_column} DESC, munic_co) AS place"
        if municipality_codes:
            requested = self.territory.filter(
                f"munic_co IN ({literals(municipality_codes)})"
            ).select("munic_co", "meso_co")
            selected = requested.join(
                units.drop("meso_co"), "munic_co", "left"
            ).selectExpr("*", rank_expr)
        else:
            # Spark applies the row_number limit before the shuffle, so each task emits at most two rows per region.
            selected = (
                units.filter(f"{latest_column} IS NOT NULL")
                .selectExpr("*", rank_expr)
                .filter("place <= 2")
            )
        member_struct = f"struct(munic_co, {listed(self._totals)})"
        top_two_exprs = (
            f"max(if(place = {n}, {member_struct}, NULL)) AS {name}"
            for n, name in enumerate(("one", "two"), start=1)
        )
        aggregated = selected.groupBy("meso_co").agg(
            *exprs(*top_two_exprs, f"struct({listed(self._strict_sums)}) AS together")
        )
        unpivot_expr = unpivot_records(
            {
                "ano": year,
                "first_co": "one.munic_co",
                "second_co": "two.munic_co",
                "first_share": ratio(f"one.{total}", total),
                "second_share": ratio(f"two.{total}", total),
                "joint_share": ratio(f"together.{total}", total),
            }
            for year, total in zip(self.calendar.years, self._totals, strict=True)
        )
        return aggregated.join(self._regions(self.counts), "meso_co").selectExpr(
            "meso_co", unpivot_expr
        )

    def headline_figures(self) -> DataFrame:
        """Return the formatted figures quoted in the report text, in columns named by unit and year.

        The focus municipality has the largest absolute population gain in the second-to-last period.
        """
        first_year, (prev_start, prev_end, latest_year) = (
            self.calendar.years[0],
            self.calendar.years[-3:],
        )
        candidates = select_municipal_units(self.counts, self.territory).selectExpr(
            "meso_co",
            "munic_co AS focus_co",
            f"total{prev_start} AS focus_from",
            f"total{prev_end} AS focus_to",
        )
        focus = first_per_key(
            candidates.dropna(), ["meso_co"], ["focus_from - focus_to", "focus_co"]
        )
        rate_column = self._rate_columns[-1]

        def change_expr(prefix: str, sit: str, start: int, end: int) -> str:
            return f"{number_text(f'{sit}{end} - {sit}{start}')} AS {prefix}change_{start}_{end}"

        return (
            self._regions(self.counts)
            .join(self._beside_parents(self.rates, [rate_column]), "meso_co")
            .join(focus, "meso_co", "left")
            .selectExpr(
                "meso_co",
                *(
                    f"{number_text(f'total{year}')} AS pop_{year}"
                    for year in (first_year, latest_year)
                ),
                *(
                    change_expr("", "total", year, latest_year)
                    for year in (first_year, prev_end)
                ),
                *(
                    change_expr(f"{sit}_", sit, prev_start, prev_end)
                    for sit in ("urb", "rur")
                ),
                *(
                    f"{rate_text(f'{level}.{rate_column}')} AS {level}_rate"
                    for level in _COMPARISON_LEVELS
                ),
                "focus_co",
                f"{number_text('focus_from')} AS focus_pop_{prev_start}",
                f"{number_text('focus_to')} AS focus_pop_{prev_end}",
                f"{number_text('focus_to - focus_from')} AS focus_change",
            )
        )

    @property
    def _totals(self) -> list[str]:
        return [f"total{year}" for year in self.calendar.years]

    @property
    def _strict_sums(self) -> list[str]:
        return [
            f"if(count({total}) = count(*), sum({total}), NULL) AS {total}"
            for total in self._totals
        ]

    @property
    def _rate_columns(self) -> list[str]:
        return [period.column for period in self.calendar.periods]

    @property
    def _rates_by_period(self) -> str:
        return unpivot_records(
            {"period": literal(period.label), "rate": period.column}
            for period in self.calendar.periods
        )

    @cached_property
    def _largest_region(self) -> int:
        return max_group_size(self.territory, ["meso_co"])

    @staticmethod
    def _regions(units: DataFrame) -> DataFrame:
        return units.filter("ut_level = 'ME'").withColumnRenamed("ut_co", "meso_co")

    def _beside_parents(self, units: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return one row per region with ``region``, ``state`` and ``country`` structs; missing parents are null."""
        unit_struct = f"struct(ut, {listed(columns)})"
        states = units.filter("ut_level = 'UF'").selectExpr(
            "ut_co AS uf_co", f"{unit_struct} AS state"
        )
        country = (
            units.filter("ut_level = 'BR'")
            .selectExpr(f"min_by({unit_struct}, ut_co)")
            .scalar()
        )
        return (
            self._regions(units)
            .selectExpr("meso_co", f"{unit_struct} AS region")
            .join(get_region_states(self.territory), "meso_co")
            .join(states, "uf_co", "left")
            .withColumn("country", country)
        )

    def _named_beside_region(self, selected: DataFrame) -> DataFrame:
        members = select_municipal_units(self.counts, self.territory).join(
            selected.distinct(), "munic_co", "left_semi"
        )
        members = members.selectExpr(
            "meso_co", "0 AS section", "munic_co", "ut", *self._totals
        )
        subtotals = members.groupBy("meso_co").agg(
            *exprs("1 AS section", "'Total' AS ut", *self._strict_sums)
        )
        combined = members.unionByName(subtotals, allowMissingColumns=True)
        region_total_exprs = [
            f"min({total}) AS region_{total}" for total in self._totals
        ]
        return join_aggregated_lookup(
            combined,
            self._regions(self.counts),
            ["meso_co"],
            region_total_exprs,
            spread_by="munic_co",
        )

    def _table_rows(self, units: DataFrame, columns: Sequence[str]) -> DataFrame:
        municipalities = select_municipal_units(units, self.territory)
        members = municipalities.selectExpr(
            "meso_co", "0 AS section", "munic_co", "ut", *columns
        )
        unpivot_expr = unpivot_records(
            {"section": i, "unit": level}
            for i, level in enumerate(_COMPARISON_LEVELS, start=1)
        )
        parents = (
            self._beside_parents(units, columns)
            .selectExpr("meso_co", unpivot_expr)
            .filter("unit IS NOT NULL")
            .selectExpr("meso_co", "section", "unit.*")
        )
        return members.unionByName(parents, allowMissingColumns=True)

    def _printed(self, df: DataFrame, format_exprs: Mapping[str, str]) -> DataFrame:
        max_rows = self._largest_region + len(_COMPARISON_LEVELS)
        numbered = number_rows(
            df, ["meso_co"], ["section", "munic_co"], "row_no", at_most=max_rows
        )
        select_exprs = (f"{expr} AS {column}" for column, expr in format_exprs.items())
        return numbered.selectExpr(
            "meso_co", "int(row_no) AS row_no", "ut", *select_exprs
        )
