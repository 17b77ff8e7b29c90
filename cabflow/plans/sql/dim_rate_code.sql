-- Rate code dimension.
SELECT CAST(ratecode_id AS INTEGER) AS ratecode_id, rate_description FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')) t(ratecode_id, rate_description);
