SELECT load_id, unnest(['hostname', 'user', 'load date', 'filename', 'label']) AS metadata_label,
       unnest([hostname, username, strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M:%S +0000'), filename,
               ledger_label]) AS metadata_value
FROM (SELECT DISTINCT * FROM load_requests)
