SELECT listing_id,
       CASE WHEN is_full THEN 'skipped' WHEN reply IS NULL THEN 'error' WHEN answer IS NULL THEN 'miss' ELSE 'found' END
           AS outcome,
       if(outcome = 'found', answer, NULL) AS postcode,
       CASE WHEN outcome <> 'error' THEN NULL
            WHEN latitude_text IS NULL OR longitude_text IS NULL THEN 'no coordinates'
            WHEN body IS NULL THEN 'no reply'
            ELSE 'reply is no JSON object' END AS error_text
FROM listing_rows LEFT JOIN service_answers USING (latitude_text, longitude_text)
