SELECT ifnull(nullif(concat_ws(',', if(grouping(is_activated) = 0, 'is_activated', NULL),
                                    if(grouping(trial_usage_band) = 0, 'trial_usage_band', NULL),
                                    if(grouping(sales_channel) = 0, 'sales_channel', NULL),
                                    if(grouping(has_cs_owner) = 0, 'has_cs_owner', NULL)), ''), 'all') AS grouped_by,
       is_activated, trial_usage_band, sales_channel, has_cs_owner,
       count(*) AS trials, count(*) FILTER (ever_converted) AS converted, converted / trials AS conversion_rate,
       conversion_rate / (SELECT nullif(avg(ever_converted::INT), 0) FROM rpt_trial_activation) AS lift
FROM rpt_trial_activation
GROUP BY CUBE (is_activated, trial_usage_band, sales_channel, has_cs_owner)
HAVING trials > 0
