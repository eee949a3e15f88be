SELECT coalesce(o.id, b.id) AS id,
    CASE WHEN b.id IS NULL THEN 'added' WHEN o.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    [name FOR name IN [
        if(o.children IS DISTINCT FROM b.children, 'children', NULL),
        if(o.props IS DISTINCT FROM b.props, 'props', NULL),
        if(o.current_depth IS DISTINCT FROM b.current_depth, 'current_depth', NULL),
        if(o.prop_value_range IS DISTINCT FROM b.prop_value_range, 'prop_value_range', NULL),
        if(o.max_depth IS DISTINCT FROM b.max_depth, 'max_depth', NULL),
        if(o.max_branching_factor IS DISTINCT FROM b.max_branching_factor,
           'max_branching_factor', NULL),
        if(o.max_properties IS DISTINCT FROM b.max_properties, 'max_properties', NULL),
        if(o.stored_value IS DISTINCT FROM b.stored_value, 'stored_value', NULL),
        if(o.valuable IS DISTINCT FROM b.valuable, 'valuable', NULL)
    ] IF name IS NOT NULL AND o.id = b.id] AS fields,
    o.valuable IS TRUE AND b.valuable IS NOT TRUE AS became_valuable
FROM observed o FULL JOIN baseline b ON o.id = b.id
WHERE coalesce(o.id, b.id) NOT IN (SELECT id FROM (FROM observed INTERSECT FROM baseline))
