-- The typed postings of the staged requests, with their label and packed content.
WITH ledger_content AS (
    SELECT * FROM ({{typed_postings}})
    JOIN (SELECT DISTINCT load_id, ledger_label FROM load_requests WHERE input_kind = 'staged') USING (load_id)
)
SELECT * FROM ({{postings_with_content}})
