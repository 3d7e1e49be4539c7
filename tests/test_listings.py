import pytest

from loomkit.plans import listings
from tests.oracle import assert_same

CASES = [
    (listings.listing_tag_array_stats, listings.LISTING_TAG_ARRAY_STATS_SQL),
    (listings.listing_tags_exploded, listings.LISTING_TAGS_EXPLODED_SQL),
    (listings.listing_price_arithmetic, listings.LISTING_PRICE_ARITHMETIC_SQL),
    (listings.listing_price_binarize, listings.LISTING_PRICE_BINARIZE_SQL),
    (listings.listing_rating_buckets, listings.LISTING_RATING_BUCKETS_SQL),
    (listings.rating_one_hot, listings.RATING_ONE_HOT_SQL),
    (listings.model_string_index, listings.MODEL_STRING_INDEX_SQL),
    (listings.listing_one_hot_categories, listings.LISTING_ONE_HOT_CATEGORIES_SQL),
    (listings.listing_origin_region_lookup, listings.LISTING_ORIGIN_REGION_LOOKUP_SQL),
    (listings.listing_date_parse, listings.LISTING_DATE_PARSE_SQL),
    (listings.listing_followup_dates, listings.LISTING_FOLLOWUP_DATES_SQL),
    (listings.model_name_case_reverse, listings.MODEL_NAME_CASE_REVERSE_SQL),
    (listings.model_name_translate, listings.MODEL_NAME_TRANSLATE_SQL),
    (listings.description_regex_extract, listings.DESCRIPTION_REGEX_EXTRACT_SQL),
    (listings.description_regex_replace, listings.DESCRIPTION_REGEX_REPLACE_SQL),
    (listings.description_tokenize, listings.DESCRIPTION_TOKENIZE_SQL),
    (listings.description_stop_words, listings.DESCRIPTION_STOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)
