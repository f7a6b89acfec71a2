-- One row per bar and broken rule.
FROM (
    SELECT date, symbol, unnest([
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR open < low OR close > high OR close < low, 'outside_range', NULL),
        if(list_max([open, high, low, close]) > upper_limit
           OR list_min([open, high, low, close]) < lower_limit, 'beyond_limit', NULL),
        if(volume < 0 OR amount < 0, 'negative_size', NULL),
        if(is_suspended AND list_count([open, high, low, close]) > 0,
           'suspended_with_prices', NULL),
        if(list_count([open, high, low, close]) BETWEEN 1 AND 3, 'incomplete_prices', NULL)
    ]) AS rule
    FROM store WHERE dataset = 'bar'
) WHERE rule IS NOT NULL
