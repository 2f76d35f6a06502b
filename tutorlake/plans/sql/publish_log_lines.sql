-- Records published from the registration log.
SELECT 'register_topic' AS topic, line AS value FROM registration_log
