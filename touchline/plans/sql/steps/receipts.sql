WITH {{posted_engagements}}
SELECT request_id, if(message = 'accepted', 202, 400) AS http_status, message,
    count(element_index) - count(refusal) AS accepted, count(refusal) AS rejected
FROM batches LEFT JOIN elements USING (request_id)
GROUP BY request_id, message
