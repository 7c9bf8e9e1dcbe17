SELECT id, generate_subscripts(tags, 1)::INT - 1 AS tag_no, unnest([tag.value FOR tag IN tags]) AS tag_value FROM nodes
