-- Estimate messages with their body and payload, each null unless it is a JSON object.
SELECT *, as_object(field(doc, 'data')) AS payload
FROM (SELECT *, as_object(body) AS doc FROM estimate_messages)
