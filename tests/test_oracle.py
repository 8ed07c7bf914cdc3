"""Each job against a DuckDB statement of what it returns, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from loadkit.plans import books, catalog, hires, landings, people, words
from tests.compare import assert_same, duck

CASES = {
    "word_count_top10": (words.word_count_top10, words.WORD_COUNT_TOP10_SQL),
    "word_count_all": (words.word_count_all, words.WORD_COUNT_ALL_SQL),
    "tokenize_lines": (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    "top_words_per_book": (words.top_words_per_book, words.TOP_WORDS_PER_BOOK_SQL),
    "word_count_after_cleaning": (words.word_count_after_cleaning, words.WORD_COUNT_AFTER_CLEANING_SQL),
    "strip_non_printable_keep_whitespace": (
        words.strip_non_printable_keep_whitespace, words.STRIP_NON_PRINTABLE_KEEP_WHITESPACE_SQL),
    "documents_top_words": (words.documents_top_words, words.DOCUMENTS_TOP_WORDS_SQL),
    "clean_strings_hires": (hires.clean_strings_hires, hires.CLEAN_STRINGS_HIRES_SQL),
    "escape_null_literal_hires": (hires.escape_null_literal_hires, hires.ESCAPE_NULL_LITERAL_HIRES_SQL),
    "truncate_hire_timestamps": (hires.truncate_hire_timestamps, hires.TRUNCATE_HIRE_TIMESTAMPS_SQL),
    "truncate_hire_timestamps_as_text": (
        hires.truncate_hire_timestamps_as_text, hires.TRUNCATE_HIRE_TIMESTAMPS_AS_TEXT_SQL),
    "add_job_ts": (hires.add_job_ts, hires.ADD_JOB_TS_SQL),
    "conform_hires_to_target": (hires.conform_hires_to_target, hires.CONFORM_HIRES_TO_TARGET_SQL),
    "nest_hire_columns": (hires.nest_hire_columns, hires.NEST_HIRE_COLUMNS_SQL),
    "latest_hire_time": (hires.latest_hire_time, hires.LATEST_HIRE_TIME_SQL),
    "dedupe_hired_employees": (hires.dedupe_hired_employees, hires.DEDUPE_HIRED_EMPLOYEES_SQL),
    "orphan_hire_references": (hires.orphan_hire_references, hires.ORPHAN_HIRE_REFERENCES_SQL),
    "departments_hiring_above_mean": (
        hires.departments_hiring_above_mean, hires.DEPARTMENTS_HIRING_ABOVE_MEAN_SQL),
    "people_name_report": (people.people_name_report, people.PEOPLE_NAME_REPORT_SQL),
    "people_salary_max": (people.people_salary_max, people.PEOPLE_SALARY_MAX_SQL),
    "strip_non_printable_people": (people.strip_non_printable_people, people.STRIP_NON_PRINTABLE_PEOPLE_SQL),
    "conform_people_to_target": (people.conform_people_to_target, people.CONFORM_PEOPLE_TO_TARGET_SQL),
    "column_name_drift": (catalog.column_name_drift, catalog.COLUMN_NAME_DRIFT_SQL),
    "column_field_drift": (catalog.column_field_drift, catalog.COLUMN_FIELD_DRIFT_SQL),
    "validate_schema": (catalog.validate_schema, catalog.VALIDATE_SCHEMA_SQL),
    "plan_catalog_conforming": (catalog.plan_catalog_conforming, catalog.PLAN_CATALOG_CONFORMING_SQL),
    "search_books": (books.search_books, books.SEARCH_BOOKS_SQL),
    "duplicate_landed_files": (landings.duplicate_landed_files, landings.DUPLICATE_LANDED_FILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql)
