WITH payments AS (
    SELECT *, trim(regexp_replace(translate(ledger_payee, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS form
    FROM ledger_content
    WHERE version_to IS NULL AND starts_with(ledger_account, 'Expenses:') AND ledger_amount > 0
      AND ledger_virtual IS NOT TRUE AND form <> ''
), pairs AS (
    SELECT source_id, a.version_from AS a_version_from, a.ledger_line AS a_line, a.ledger_entry AS a_entry,
           b.version_from AS b_version_from, b.ledger_line AS b_line, b.ledger_entry AS b_entry, ledger_amount,
           abs(a.ledger_date - b.ledger_date)::INT AS days_apart,
           string_split(a.form, '') AS a_letters, string_split(b.form, '') AS b_letters,
           list_sort(list_distinct(a_letters || b_letters)) AS alphabet
    FROM payments a JOIN payments b USING (source_id, ledger_commodity, ledger_amount)
    WHERE a.ledger_line < b.ledger_line AND abs(a.ledger_date - b.ledger_date) <= 5
)
-- levenshtein counts bytes here, so each code point is first replaced by a one-byte stand-in.
SELECT * EXCLUDE (a_letters, b_letters, alphabet),
       levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN a_letters], ''),
                   array_to_string([chr(list_position(alphabet, x)) FOR x IN b_letters], ''))::INT AS edits
FROM pairs
WHERE edits <= 2
