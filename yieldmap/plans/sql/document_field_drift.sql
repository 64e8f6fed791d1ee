SELECT key AS field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END
           AS value_kind,
       count(*) AS document_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file, max(file_name) AS last_file,
       key IN ('_id', 'postalCode', 'rent', 'additionalCostsRaw', 'registrationCost', 'deposit', 'areaSqm',
               'matchCapacity', 'availability', 'description', 'crawledAt') AS is_declared
FROM (SELECT file_name, payload FROM line_documents), json_each(payload)
GROUP BY key, value_kind
