WITH parsed AS (SELECT CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM product_docs),
listed AS (
    SELECT unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
                       WHEN json_type(doc, '$.products') = 'ARRAY' THEN json_extract(doc, '$.products[*]')
                  END) AS product
    FROM parsed
),
members AS (
    SELECT list_transform(
        json_extract(product, ['$.product_id', '$.id', '$.sku', '$.category', '$.product_category']),
        lambda member: CASE WHEN member::VARCHAR NOT IN ('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}')
                            THEN json_extract_string(member, '$') END) AS filled
    FROM listed
    WHERE json_type(product) = 'OBJECT'
),
chosen AS (
    SELECT coalesce(filled[1], filled[2], filled[3]) AS id, coalesce(filled[4], filled[5], 'unknown') AS name
    FROM members
)
SELECT DISTINCT strip(id) AS product_id, strip(name) AS category FROM chosen WHERE id IS NOT NULL
