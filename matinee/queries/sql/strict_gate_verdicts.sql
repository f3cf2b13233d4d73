-- uses: cleaning_report
SELECT run_no, orphan_ratio, duplicate_ratio,
    CASE
        WHEN orphan_ratio > max_orphans THEN 'orphan_ratio_too_high'
        WHEN duplicate_ratio > max_duplicates THEN 'duplicate_ratio_too_high'
        ELSE 'passed'
    END AS verdict,
    CASE WHEN verdict = 'passed' THEN ratings_output_rows ELSE 0 END AS ratings_saved
FROM cleaning_report, (VALUES (1, 0.05, 0.20), (2, 0, 0), (3, 1, 0)) AS runs (run_no, max_orphans, max_duplicates)
