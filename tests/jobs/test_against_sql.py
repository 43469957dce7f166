"""Check that every job with an exactly defined result matches its reference SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillsight.jobs import (
    articles,
    articles_sql,
    basket_rules,
    basket_rules_sql,
    baskets,
    baskets_sql,
    best_sellers,
    best_sellers_sql,
    clusters,
    clusters_sql,
    item_names,
    item_names_sql,
    loan_data,
    loan_data_sql,
    members,
    members_sql,
    orders_sql,
    rain,
    rain_sql,
    recommendations,
    recommendations_sql,
    shared_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)

REFERENCE_SQL_BY_JOB = {
    members.member_key_range_scan: members_sql.CARD_MEMBER_IDS,
    members.member_purchase_rollup: members_sql.PURCHASE_COUNTS,
    members.purchase_day_files: members_sql.PURCHASES_OF_DAY,
    members.purchase_ratings: members_sql.PURCHASE_RATINGS,
    recommendations.top_items_by_factors: recommendations_sql.TOP_ITEMS_BY_INNER_PRODUCT,
    baskets.basket_folder_union: baskets_sql.MERCHANT_BASKET_COUNTS,
    baskets.basket_item_weights: baskets_sql.ITEM_WEIGHTS,
    baskets.basket_line_parsing: baskets_sql.PARSED_BASKET_LINES,
    baskets.first_merchant_baskets: baskets_sql.FIRST_MERCHANT_BASKETS,
    baskets.merchant_basket_extract: baskets_sql.BUSIEST_MERCHANT_BASKETS,
    baskets.rcfile_basket_import: baskets_sql.BASKET_ITEM_CELLS,
    basket_rules.basket_association_rules: basket_rules_sql.ASSOCIATION_RULES,
    basket_rules.basket_frequent_itemsets: basket_rules_sql.FREQUENT_ITEMSETS,
    basket_rules.basket_rule_suggestions: basket_rules_sql.RULE_SUGGESTIONS,
    basket_rules.merchant_association_rules: basket_rules_sql.MERCHANT_ASSOCIATION_RULES,
    basket_rules.merchant_frequent_itemsets: basket_rules_sql.MERCHANT_FREQUENT_ITEMSETS,
    basket_rules.merchant_rule_suggestions: basket_rules_sql.MERCHANT_RULE_SUGGESTIONS,
    best_sellers.hot_basket_item_terms: best_sellers_sql.HOT_BASKET_ITEM_TERMS,
    best_sellers.hot_item_keywords: best_sellers_sql.HOT_ITEM_KEYWORDS,
    best_sellers.hot_words: best_sellers_sql.HOT_WORDS,
    best_sellers.paid_order_hot_items: best_sellers_sql.PAID_ORDER_HOT_ITEMS,
    best_sellers.shop_hot_items: best_sellers_sql.SHOP_HOT_ITEMS,
    best_sellers.shop_hot_thresholds: best_sellers_sql.SHOP_HOT_THRESHOLDS,
    best_sellers.shop_top_items: best_sellers_sql.SHOP_TOP_ITEMS,
    item_names.catalogue_name_tf_idf: item_names_sql.CATALOGUE_NAME_TF_IDF,
    item_names.shop_top_keywords: item_names_sql.SHOP_TOP_KEYWORDS,
    item_names.sold_name_term_weights: item_names_sql.SOLD_NAME_TERM_WEIGHTS,
    articles.article_index: articles_sql.ARTICLE_INDEX,
    articles.article_term_frequencies: articles_sql.TERM_FREQUENCIES,
    articles.article_tokens: articles_sql.TAGGED_TOKENS,
    articles.noun_dictionary: articles_sql.NOUN_DICTIONARY,
    articles.noun_tf_idf: articles_sql.NOUN_TF_IDF,
    articles.term_idf: articles_sql.TERM_IDF,
    articles.word_count: articles_sql.WORD_COUNTS,
    weather.forecast_errors: weather_sql.FORECAST_ERRORS,
    weather.forecast_roc_area: weather_sql.FORECAST_ROC_AREA,
    weather.station_correlations: weather_sql.STATION_CORRELATIONS,
    weather.weather_attribute_rules: weather_sql.ATTRIBUTE_RULES,
    weather.weather_correlation: weather_sql.WEATHER_CORRELATION,
    rain.weather_sparse_lines: rain_sql.LABELLED_MEASURES,
    clusters.nearest_given_centres: clusters_sql.NEAREST_LABEL_CENTRES,
    loan_data.loan_category_profile: loan_data_sql.CATEGORY_PROFILE,
    loan_data.loan_encoded_features: loan_data_sql.ENCODED_FEATURES,
    loan_data.loan_feature_ranking: loan_data_sql.FEATURE_RANKING,
    loan_data.loan_line_validation: loan_data_sql.LINE_VALIDATION_RESULTS,
    loan_data.loan_unseen_categories: loan_data_sql.UNSEEN_CATEGORIES,
    streams.stream_current_orders: shared_sql.CURRENT_ORDERS,
    streams.stream_daily_order_counts: orders_sql.DAILY_RECORD_COUNTS,
    streams.stream_shop_item_totals: streams_sql.SHOP_ITEM_TOTALS,
    streams.stream_term_idf: streams_sql.TERM_STATISTICS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_job_matches_reference_sql_without_broadcast_joins(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])
