-- For each staged load that has postings, the live postings of its label.
SELECT * FROM (SELECT DISTINCT load_id, ledger_label FROM ({{staged_postings}}))
JOIN ledger_sources USING (ledger_label)
JOIN ({{postings_with_content}}) USING (source_id)
WHERE version_to IS NULL
