"""Tests that compare catalog queries with their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelex.plans import (
    inputs,
    pricing,
    text_steps,
    text_tables,
    trip_patterns,
    trip_quality,
    trip_steps,
    trip_tables,
    vendor_reports,
    words,
)
from farelex.plans.catalog import QUERIES
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    pricing.all_vendor_reports: pricing.ALL_VENDOR_REPORTS_SQL,
    trip_tables.scan_parquet_trips: inputs.CONFORMED_REISSUES_SQL,
    trip_tables.union_trip_deliveries: inputs.DELIVERIES_SQL,
    trip_tables.clean_trips: inputs.CLEANED_TRIPS_SQL,
    trip_tables.validate_trips: trip_tables.QUARANTINED_TRIPS_SQL,
    trip_tables.replace_reissued_months: trip_tables.NEWEST_ISSUES_SQL,
    trip_tables.upsert_vendor_month_totals: trip_tables.NEWEST_ISSUE_TOTALS_SQL,
    vendor_reports.earnings_per_month: vendor_reports.EARNINGS_PER_MONTH_SQL,
    vendor_reports.above_average_vendors: vendor_reports.ABOVE_AVERAGE_VENDORS_SQL,
    vendor_reports.cohort_trips: vendor_reports.COHORT_TRIPS_SQL,
    vendor_reports.canceled_trips_per_month: vendor_reports.CANCELED_TRIPS_PER_MONTH_SQL,
    vendor_reports.average_canceled_trips: vendor_reports.AVERAGE_CANCELED_TRIPS_SQL,
    vendor_reports.cancellation_rate: vendor_reports.CANCELLATION_RATE_SQL,
    vendor_reports.vendor_ranking_year: vendor_reports.VENDOR_RANKING_YEAR_SQL,
    vendor_reports.vendor_ranking_month: vendor_reports.VENDOR_RANKING_MONTH_SQL,
    vendor_reports.top_distance_vendors_year: vendor_reports.TOP_DISTANCE_VENDORS_YEAR_SQL,
    vendor_reports.top_distance_vendors_month: vendor_reports.TOP_DISTANCE_VENDORS_MONTH_SQL,
    vendor_reports.vendor_month_trend: vendor_reports.VENDOR_MONTH_TREND_SQL,
    vendor_reports.earnings_subtotals: vendor_reports.EARNINGS_SUBTOTALS_SQL,
    pricing.card_surcharge: pricing.SURCHARGED_TRIPS_SQL,
    pricing.earnings_per_month_surcharged: pricing.SURCHARGED_EARNINGS_SQL,
    pricing.canceled_trips_surcharged: pricing.SURCHARGED_CANCELED_TRIPS_SQL,
    pricing.average_canceled_surcharged: pricing.SURCHARGED_AVERAGE_CANCELED_SQL,
    pricing.vendor_ranking_year_surcharged: pricing.SURCHARGED_RANKING_YEAR_SQL,
    pricing.vendor_ranking_month_surcharged: pricing.SURCHARGED_RANKING_MONTH_SQL,
    pricing.surcharge_effect_on_earnings: pricing.SURCHARGE_EFFECT_ON_EARNINGS_SQL,
    pricing.surcharge_cohort_changes: pricing.SURCHARGE_COHORT_CHANGES_SQL,
    pricing.surcharge_rank_shift: pricing.SURCHARGE_RANK_SHIFT_SQL,
    pricing.surcharge_rate_sweep: pricing.SURCHARGE_RATE_SWEEP_SQL,
    pricing.surcharge_rate_for_target: pricing.SURCHARGE_RATE_FOR_TARGET_SQL,
    trip_quality.trip_column_profile: trip_quality.TRIP_COLUMN_PROFILE_SQL,
    trip_quality.cleaning_audit: trip_quality.CLEANING_AUDIT_SQL,
    trip_quality.cleaning_effect_on_reports: trip_quality.CLEANING_EFFECT_ON_REPORTS_SQL,
    trip_quality.trips_outside_file_month: trip_quality.TRIPS_OUTSIDE_FILE_MONTH_SQL,
    trip_quality.reissue_differences: trip_quality.REISSUE_DIFFERENCES_SQL,
    trip_quality.route_distance_outliers: trip_quality.ROUTE_DISTANCE_OUTLIERS_SQL,
    trip_quality.match_refunds: trip_quality.MATCHED_REFUNDS_SQL,
    trip_quality.repeated_trips: trip_quality.REPEATED_TRIPS_SQL,
    trip_patterns.vendor_top_routes: trip_patterns.VENDOR_TOP_ROUTES_SQL,
    trip_patterns.cancellation_hotspots: trip_patterns.CANCELLATION_HOTSPOTS_SQL,
    trip_patterns.zone_expected_earnings: trip_patterns.ZONE_EXPECTED_EARNINGS_SQL,
    trip_patterns.vendor_peak_load: trip_patterns.VENDOR_PEAK_LOAD_SQL,
    trip_patterns.vendor_shifts: trip_patterns.VENDOR_SHIFTS_SQL,
    trip_patterns.earnings_per_hour: trip_patterns.EARNINGS_PER_HOUR_SQL,
    trip_patterns.unrecorded_tips: trip_patterns.UNRECORDED_TIPS_SQL,
    trip_patterns.trimmed_earnings_per_mile: trip_patterns.TRIMMED_EARNINGS_PER_MILE_SQL,
    words.lemmatize_words: words.LEMMATIZED_WORDS_SQL,
    words.categorize_words: words.CATEGORIZED_WORDS_SQL,
    words.word_counts: words.WORD_COUNTS_SQL,
    words.top_corpus_words: words.TOP_WORDS_SQL,
    words.top_tagged_corpus_words: words.TOP_TAGGED_WORDS_SQL,
    words.top_words_per_category: words.TOP_WORDS_PER_CATEGORY_SQL,
    words.unknown_words: words.UNKNOWN_WORDS_SQL,
    words.lexicon_usage: words.LEXICON_USAGE_SQL,
    words.work_vocabulary_profile: words.WORK_VOCABULARY_PROFILE_SQL,
    words.distinctive_words_per_work: words.DISTINCTIVE_WORDS_PER_WORK_SQL,
    words.word_collocations: words.WORD_COLLOCATIONS_SQL,
    words.keyword_rank: words.KEYWORD_RANK_SQL,
    words.word_families: words.WORD_FAMILIES_SQL,
    text_tables.lemma_forms: text_steps.LEMMA_FORMS_SQL,
    text_tables.normalize_and_tag_tokens: text_tables.TAGGED_TOKENS_SQL,
    text_tables.word_index: text_tables.WORD_INDEX_SQL,
    text_tables.merge_text_editions: text_tables.CURRENT_EDITIONS_SQL,
    text_tables.update_word_counts: text_tables.CURRENT_WORD_COUNTS_SQL,
    text_steps.scan_text_lines: text_steps.UPLOADED_LINES_SQL,
    text_steps.tokenize: text_steps.TOKENS_SQL,
    text_steps.strip_punctuation: text_steps.UNPUNCTUATED_LINES_SQL,
    text_steps.lowercase_text: text_steps.LOWERED_LINES_SQL,
    text_steps.split_on_space: text_steps.LINE_PIECES_SQL,
    text_steps.drop_empty_tokens: text_steps.FILLED_PIECES_SQL,
    text_steps.remove_stop_words: text_steps.CONTENT_TOKENS_SQL,
    text_steps.lemmatize_nouns: text_steps.NOUN_LEMMAS_SQL,
    text_steps.lemmatize_verbs: text_steps.VERB_LEMMAS_SQL,
    text_steps.normalize_tokens: text_steps.TOKEN_WORDS_SQL,
    text_steps.top_tokens: text_steps.TOP_TOKENS_SQL,
    trip_steps.rename_columns: trip_steps.RENAMED_REISSUES_SQL,
    trip_steps.select_columns: trip_steps.NARROWED_TRIPS_SQL,
    trip_steps.drop_column: trip_steps.UNTAGGED_TRIPS_SQL,
    trip_steps.tag_month: trip_steps.TRIPS_UNDER_ONE_LABEL_SQL,
    trip_steps.union_all_months: trip_steps.STACKED_MONTHS_SQL,
    trip_steps.recode_payment_type: trip_steps.RECODED_PAYMENTS_SQL,
    trip_steps.zero_no_charge_amount: trip_steps.ZEROED_AMOUNTS_SQL,
    trip_steps.abs_negative_amount: trip_steps.UNSIGNED_AMOUNTS_SQL,
    trip_steps.swap_reversed_timestamps: trip_steps.ORDERED_TIMES_SQL,
    trip_steps.reset_instant_trip_distance: trip_steps.RESET_DISTANCES_SQL,
    trip_steps.reset_instant_trip_location: trip_steps.RESET_LOCATIONS_SQL,
    trip_steps.filter_moving_trips: trip_steps.MOVING_TRIPS_SQL,
    trip_steps.filter_canceled_trips: trip_steps.CANCELED_TRIPS_SQL,
    trip_steps.gains_per_mile: trip_steps.TRIP_GAINS_PER_MILE_SQL,
    trip_steps.scale_and_round: trip_steps.SCALED_AMOUNTS_SQL,
    trip_steps.count_by_vendor_month: trip_steps.VENDOR_MONTH_COUNTS_SQL,
    trip_steps.sum_by_vendor_month: trip_steps.VENDOR_MONTH_SUMS_SQL,
    trip_steps.sum_by_vendor: trip_steps.VENDOR_SUMS_SQL,
    trip_steps.vendor_average_gains: trip_steps.VENDOR_AVERAGE_GAINS_SQL,
    trip_steps.overall_average_gains: trip_steps.OVERALL_AVERAGE_GAINS_SQL,
    trip_steps.attach_overall_average: trip_steps.COMPARED_AVERAGES_SQL,
    trip_steps.join_cohort_trips: trip_steps.RAW_COHORT_TRIPS_SQL,
    trip_steps.sort_vendor_month: trip_steps.SUMS_IN_KEY_ORDER_SQL,
    trip_steps.sort_metric_desc: trip_steps.VENDORS_BY_DISTANCE_SQL,
    trip_steps.sort_month_then_gains: trip_steps.RAW_RANKING_MONTH_SQL,
}

QUERIES_WITHOUT_SQL = [query for query in QUERIES.values() if query not in SQL_BY_QUERY]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a future per selected query that compares it with its reference SQL on one dataset.

    Small queries spend most of their time waiting, so several run concurrently. The edge-case
    dataset also exercises the large-data code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward_dir":
        for name, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(name, value)

    def compare_with_sql(query):
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
